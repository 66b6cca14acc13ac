"""Declared schemas of the stored tables and raw feeds."""

from pyspark.sql import types as T

SOURCE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
])

#: The stored catalog, one row per course, unique on (source.name, accessLink).
CATALOG = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("shortDescription", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("language", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("source", SOURCE),
    T.StructField("accessLink", T.StringType()),
    T.StructField("externalId", T.StringType()),
    T.StructField("lastUpdated", T.TimestampType()),
    T.StructField("createdAt", T.TimestampType()),
    T.StructField("updatedAt", T.TimestampType()),
])

CATALOG_COLUMNS = [f.name for f in CATALOG.fields]

#: The nine fields an import sets on a course.
IMPORTED_FIELDS = ["title", "shortDescription", "keywords", "language", "level",
                   "source", "accessLink", "externalId", "lastUpdated"]

#: Neighbour lists, one row per vectorised course.
SIMILARITY = T.StructType([
    T.StructField("courseId", T.StringType()),
    T.StructField("similar_ids", T.ArrayType(T.StringType())),
    T.StructField("scores", T.ArrayType(T.DoubleType())),
])

UDEMY_FIELDS = ["id", "title", "desc", "headline", "course_url", "category", "subcategory",
                "topic", "language", "level", "last_update_date", "published_time"]

#: One line of the headered feed: position, run and the twelve raw string fields.
UDEMY_ROWS = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("run_id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in UDEMY_FIELDS])

#: One physical line of the positional feed.
COURSERA_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

SYNC_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("q", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("limit", T.StringType()),
])

COURSE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("course_id", T.StringType()),
    T.StructField("limit", T.StringType()),
])

STATUS_LOG = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])
