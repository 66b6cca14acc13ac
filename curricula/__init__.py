"""curricula: a Spark-native engine for catalogs of text-described courses.

The package cleans raw course feeds into one catalog schema and merges them by
natural key, answers full-text and faceted searches with stable paging,
computes catalog statistics and builds same-language TF-IDF neighbour lists.
Every operator is a function from DataFrames to DataFrames, so Catalyst plans
each job as a whole.

Layout:

* ``functions``  column expressions (cleaning, URLs, dates, tokens, hashing)
* ``sources``    readers and writers for stored tables and raw feeds
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      end-to-end jobs taking ``(spark, base_dir)``
* ``streaming``  Structured Streaming versions of the request and feed jobs
"""

__version__ = "0.1.0"
