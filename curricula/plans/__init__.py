"""End-to-end jobs.  Functions named after a job take ``(spark, base)``, where
``base`` is the folder holding the input tables, and return a DataFrame."""
