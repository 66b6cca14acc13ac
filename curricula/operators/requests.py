"""Course detail and similar-course requests answered from the catalog and
the stored neighbour lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HEX24 = r"^[0-9A-Fa-f]{24}\z"
NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
DEFAULT_SIMILAR = 10
MAX_SIMILAR = 50


def valid_id(c) -> F.Column:
    return F.coalesce(c.rlike(HEX24), F.lit(False))


def course_lookup(requests: DataFrame, presented: DataFrame) -> DataFrame:
    """Status and public view for every detail request.

    'bad_request' for a malformed id, 'ok' when a course has the id (compared
    lower-cased), else 'not_found'.  Each request row gets its own answer.
    """
    detail = requests.filter(F.col("kind") == "detail").select(
        "request_id", "course_id", valid_id(F.col("course_id")).alias("_valid"),
        F.lower("course_id").alias("_key"))
    view = presented.select(F.col("id").alias("_key"), "id", "title", "language", "level",
                            "source_name", "accessLink", "lastUpdated")
    j = detail.join(view, "_key", "left")
    ok = F.col("_valid") & F.col("id").isNotNull()
    status = F.when(~F.col("_valid"), "bad_request").when(ok, "ok").otherwise("not_found")
    cols = ["id", "title", "language", "level", "source_name", "accessLink", "lastUpdated"]
    return j.select("request_id", status.alias("status"),
                    *[F.when(ok, F.col(c)).alias(c) for c in cols])


def similar_limit(raw) -> F.Column:
    """Number of stored neighbours to take: the limit truncated toward zero;
    null, empty, non-numeric or 0 give 10; at most 50."""
    text = F.trim(raw)
    n = F.when(text.rlike(NUMBER), text.try_cast("double"))
    t = F.when(n >= 0, F.floor(n)).otherwise(F.ceil(n))
    t = F.when(t.isNull() | (t == 0), F.lit(DEFAULT_SIMILAR)).otherwise(t)
    return F.least(t, F.lit(MAX_SIMILAR)).cast("long")


def similar_pages(requests: DataFrame, snapshot: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """(request_id, position, id) for every similar-courses request.

    Answers are computed once per distinct (course, n) and joined back, so a
    hot course costs one list lookup however often it is requested.
    """
    sim = (requests.filter((F.col("kind") == "similar") & valid_id(F.col("course_id")))
           .select("request_id", F.col("course_id").alias("courseId"),
                   similar_limit(F.col("limit")).alias("n")))
    shapes = sim.select("courseId", "n").distinct()
    lists = shapes.join(snapshot.select("courseId", "similar_ids"), "courseId")
    size = F.size("similar_ids")
    keep = F.when(F.col("n") >= 0, F.least(F.col("n"), size)).otherwise(
        F.greatest(size + F.col("n"), F.lit(0)))
    items = (lists.select("courseId", "n", F.posexplode(F.slice(
        F.col("similar_ids"), 1, F.greatest(keep, F.lit(0)).cast("int"))).alias("pos", "id")))
    alive = items.join(catalog_ids.select("id").distinct(), "id", "left_semi")
    # A group is one stored list (at most 50 entries after the cut).
    pages = alive.withColumn("position", F.row_number().over(
        Window.partitionBy("courseId", "n").orderBy("pos")))
    return (sim.join(pages, ["courseId", "n"])
            .select("request_id", F.col("position").cast("int").alias("position"), "id"))


def neighbour_audit(snapshot: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Stored neighbour lists checked against the catalog: owner present,
    list length, entries naming no course, alignment and self references."""
    ids = catalog_ids.select(F.col("id").alias("_id")).distinct()
    owners = snapshot.join(ids, snapshot["courseId"] == ids["_id"], "left")
    entries = snapshot.select("courseId", F.explode("similar_ids").alias("nb"))
    dangling = (entries.join(ids, entries["nb"] == ids["_id"], "left_anti")
                .groupBy("courseId").agg(F.count(F.lit(1)).alias("dangling")))
    scores = F.col("scores")
    rises = F.exists(F.sequence(F.lit(2), F.greatest(F.size(scores), F.lit(2))),
                     lambda i: F.coalesce(F.get(scores, i - 1) > F.get(scores, i - 2), F.lit(False)))
    aligned = (F.size("similar_ids") == F.size(scores)) & ((F.size(scores) < 2) | ~rises)
    return (owners.join(dangling, "courseId", "left")
            .select("courseId", F.col("_id").isNotNull().alias("owner_exists"),
                    F.size("similar_ids").cast("int").alias("listed"),
                    F.coalesce("dangling", F.lit(0)).cast("int").alias("dangling"),
                    aligned.alias("aligned"),
                    F.array_contains("similar_ids", F.col("courseId")).alias("self_listed")))
