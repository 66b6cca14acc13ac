"""Feed import jobs: conform, reject, pick winners, merge into the catalog.

``sync_run`` imports one run; ``replay_runs`` applies every valid run in
request order.  Both write each merged catalog as a new table version and
quarantine rejected lines, and the replay records every applied run in a
progress table so a restart resumes after the last applied run.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from curricula.operators import feeds as FD
from curricula.operators import merge as M
from curricula.schema import CATALOG_COLUMNS, COURSERA_LINES, UDEMY_ROWS
from curricula.functions.text import UNICODE_WS
from curricula.session import new_run_dir
from curricula.sources.feeds import read_headered_csv, read_positional_text
from curricula.sources.tables import read_base_catalog, read_if_present, read_table

log = logging.getLogger(__name__)


class FeedTables:
    """The raw inputs of an import: runs, both feeds and the stored catalog."""

    def __init__(self, spark: SparkSession, base: str | None = None, *, runs=None, rows=None,
                 lines=None, catalog=None):
        self.spark = spark
        self.runs = runs if runs is not None else read_table(spark, base, "sync_runs")
        self.rows = rows if rows is not None else read_table(spark, base, "udemy_rows")
        self.lines = lines if lines is not None else read_table(spark, base, "coursera_lines")
        self.catalog = (catalog if catalog is not None
                        else read_base_catalog(spark, base)).select(*CATALOG_COLUMNS)

    @property
    def fields(self) -> DataFrame:
        return FD.split_coursera(self.lines)

    def conformed(self) -> DataFrame:
        return FD.conform_udemy(self.rows).unionByName(FD.conform_coursera(self.fields))

    def rejects(self) -> DataFrame:
        return FD.feed_rejects(self.rows, self.fields)

    def winners(self) -> DataFrame:
        return M.batch_winners(self.conformed())

    def valid_winners(self) -> DataFrame:
        return M.valid_winners(self.winners(), self.runs)

    def processed(self) -> DataFrame:
        return FD.processed_counts(self.rows, self.lines)


# Per-line queries ---------------------------------------------------------------

def split_coursera_fields(spark, base):
    return FD.split_coursera(read_table(spark, base, "coursera_lines"))


def clean_feed_text(spark, base):
    return FD.clean_udemy_text(read_table(spark, base, "udemy_rows"))


def normalize_udemy_urls(spark, base):
    return FD.udemy_links(read_table(spark, base, "udemy_rows"))


def classify_udemy_levels(spark, base):
    return FD.udemy_levels(read_table(spark, base, "udemy_rows"))


def whitelist_coursera_values(spark, base):
    return FD.whitelist_coursera(FD.split_coursera(read_table(spark, base, "coursera_lines")))


def build_feed_keywords(spark, base):
    t = FeedTables(spark, base)
    return FD.feed_keywords(t.rows, t.fields)


def parse_feed_dates(spark, base):
    t = FeedTables(spark, base)
    return FD.feed_dates(t.rows, t.fields)


def conform_udemy_rows(spark, base):
    return FD.conform_udemy(read_table(spark, base, "udemy_rows"))


def conform_coursera_lines(spark, base):
    return FD.conform_coursera(FD.split_coursera(read_table(spark, base, "coursera_lines")))


def feed_rejects(spark, base):
    return FeedTables(spark, base).rejects()


def batch_key_winners(spark, base):
    return FeedTables(spark, base).winners().select(
        "run_id", "source_name", "accessLink", "line_no", "lines")


def dispatch_sync_runs(spark, base):
    return M.dispatch_runs(read_table(spark, base, "sync_runs"))


def unify_feeds(spark, base):
    t = FeedTables(spark, base)
    return M.unify_feeds(t.winners(), t.runs)


def merge_actions(spark, base):
    """Each valid run measured alone against the stored catalog."""
    t = FeedTables(spark, base)
    return M.merge_actions(t.valid_winners(), t.catalog)


def ingest_report(spark, base):
    t = FeedTables(spark, base)
    actions = M.merge_actions(t.valid_winners(), t.catalog)
    return M.ingest_report(t.runs, t.processed(), t.rejects(), actions)


# Importing ------------------------------------------------------------------------

def ordered_valid_runs(runs: DataFrame) -> list[tuple[int, str, object]]:
    """(run_id, importer, requested_at) of valid runs in application order.

    The run list is control metadata (one row per feed file), so it is the one
    thing brought to the driver to sequence the merges.
    """
    v = M.valid_runs(runs).orderBy("requested_at", "run_id")
    return [(r.run_id, r.importer, r.requested_at) for r in v.collect()]


def apply_run(spark: SparkSession, catalog: DataFrame, winners: DataFrame, run_id: int,
              run_ts, out_dir: str, seq: int) -> tuple[str, dict]:
    """Merge one run into ``catalog``; write the new version; return its path
    and the insert/update counters measured against ``catalog``.

    The counters are observed while the new version is written, so a run
    costs one Spark job.
    """
    batch = winners.filter(F.col("run_id") == run_id)
    merged = M.upsert(catalog, batch, F.lit(run_ts).cast("timestamp"), action_col="_action")
    seen = Observation(f"run_{run_id}_{uuid.uuid4().hex[:8]}")
    merged = merged.observe(seen, F.count_if(F.col("_action") == "insert").alias("upserted"),
                            F.count_if(F.col("_action") == "update").alias("modified"))
    path = f"{out_dir}/catalog/v={seq:06d}-{uuid.uuid4().hex[:8]}"
    merged.drop("_action").write.mode("errorifexists").parquet(path)
    counts = seen.get
    return path, {"upserted": counts["upserted"], "modified": counts["modified"]}


def apply_runs(spark: SparkSession, catalog: DataFrame, winners: DataFrame, run_ids: list[int],
               out_dir: str, seq: int) -> tuple[str, list[dict]]:
    """Merge several runs into ``catalog`` in one pass; as ``apply_run``, with the counters of each run."""
    merged = M.upsert_runs(catalog, winners.filter(F.col("run_id").isin(run_ids)), "_actions")

    def times(run_id: int, action: str) -> Column:
        return F.count_if(F.exists("_actions", lambda a: (a["run_id"] == run_id) & (a["action"] == action)))

    seen = Observation(f"runs_{uuid.uuid4().hex[:8]}")
    merged = merged.observe(seen, *[times(run_id, action).alias(f"{action}_{run_id}")
                                    for run_id in run_ids for action in ("insert", "update")])
    path = f"{out_dir}/catalog/v={seq:06d}-{uuid.uuid4().hex[:8]}"
    merged.drop("_actions").write.mode("errorifexists").parquet(path)
    counts = seen.get
    return path, [{"upserted": counts[f"insert_{r}"], "modified": counts[f"update_{r}"]} for r in run_ids]


def replay_runs(spark: SparkSession, tables: FeedTables, state_dir: str,
                stop_after: int | None = None, at_once: bool = False) -> DataFrame:
    """Apply every valid run in request order; resume from ``state_dir``.

    State: ``winners`` (all runs' winning lines, partitioned by run),
    ``rejects`` (quarantined lines, partitioned by run), ``catalog/v=...``
    (one version per applied run) and ``progress`` (one row per applied run
    with its version path and counters).  ``stop_after`` applies at most that
    many further runs, which lets tests interrupt a replay.
    """
    kept = []
    for name, table in ("winners", tables.valid_winners()), ("rejects", tables.rejects()):
        if not applied_runs(spark, state_dir):
            table.write.mode("overwrite").partitionBy("run_id").parquet(f"{state_dir}/{name}")
        # The schema is given because a table without rows has no files.
        kept.append(spark.read.schema(table.schema).parquet(f"{state_dir}/{name}"))
    return apply_pending(spark, tables, kept[0], state_dir, stop_after, kept[1], at_once)


def apply_pending(spark: SparkSession, tables: FeedTables, winners: DataFrame, state_dir: str,
                  stop_after: int | None = None, rejects: DataFrame | None = None,
                  at_once: bool = False) -> DataFrame:
    """Apply the valid runs of ``tables`` not yet recorded in ``state_dir``,
    in request order, starting from the last recorded catalog version."""
    progress_path = f"{state_dir}/progress"
    done = applied_runs(spark, state_dir)
    applied = {r["run_id"] for r in done}
    current = (spark.read.parquet(done[-1]["path"]) if done else tables.catalog)
    seq = len(done)
    # Per-run line counters: one small row per (run, feed).
    processed = {(r.run_id, r.feed): r.processed for r in tables.processed().collect()}
    rejects = rejects if rejects is not None else tables.rejects()
    skipped = {(r.run_id, r.feed): r["count"] for r in
               rejects.groupBy("run_id", "feed").count().collect()}
    pending = [run for run in ordered_valid_runs(tables.runs) if run[0] not in applied]
    if stop_after is not None:
        pending = pending[:max(stop_after, 0)]
    for runs in [pending] if at_once and pending else [[run] for run in pending]:
        if at_once:
            path, counts = apply_runs(spark, current, winners, [run_id for run_id, _, _ in runs], state_dir, seq)
        else:
            path, one = apply_run(spark, current, winners, runs[0][0], runs[0][2], state_dir, seq)
            counts = [one]
        rows = [{"seq": seq + i, "run_id": run_id, "importer": importer, "path": path,
                 "processed": int(processed.get((run_id, importer), 0)),
                 "skipped": int(skipped.get((run_id, importer), 0)),
                 **{k: int(v) for k, v in counts[i].items()}} for i, (run_id, importer, _) in enumerate(runs)]
        spark.createDataFrame(rows, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(progress_path)
        for row in rows:
            log.info("applied run %s: %s", row["run_id"], row)
        current = spark.read.parquet(path)
        seq += len(runs)
    return current


PROGRESS_SCHEMA = ("seq long, run_id long, importer string, path string, processed long, "
                   "skipped long, upserted long, modified long")


def read_progress(spark: SparkSession, state_dir: str) -> DataFrame:
    """Applied runs recorded in ``state_dir``: order, run, version path and counters."""
    return spark.read.schema(PROGRESS_SCHEMA).parquet(f"{state_dir}/progress")


def applied_runs(spark: SparkSession, state_dir: str) -> list:
    """The recorded runs in order; none when ``state_dir`` is new."""
    progress = read_if_present(spark, f"{state_dir}/progress", PROGRESS_SCHEMA)
    rows = progress.collect() if progress is not None else []
    return sorted(rows, key=lambda r: r["seq"])


def sync_run(spark: SparkSession, tables: FeedTables, run_id: int, out_dir: str) -> DataFrame:
    """Import one run into the stored catalog and return the merged catalog."""
    runs = {r[0]: r for r in ordered_valid_runs(tables.runs)}
    if run_id not in runs:
        raise ValueError(f"run {run_id} resolves to no importer")
    _, importer, run_ts = runs[run_id]
    rejects = tables.rejects().filter(F.col("run_id") == run_id)
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    winners = tables.valid_winners().filter(F.col("run_id") == run_id)
    path, counts = apply_run(spark, tables.catalog, winners, run_id, run_ts, out_dir, 0)
    log.info("imported run %s (%s): %s", run_id, importer, counts)
    return spark.read.parquet(path)


def _first_run_of(tables: FeedTables, importer: str) -> int:
    for run_id, imp, _ in ordered_valid_runs(tables.runs):
        if imp == importer:
            return run_id
    raise ValueError(f"no run resolves to the {importer} importer")


def sync_udemy_feed(spark, base, run_id: int | None = None):
    """Import one headered-feed run (default: the first in request order)."""
    t = FeedTables(spark, base)
    rid = run_id if run_id is not None else _first_run_of(t, "udemy")
    return sync_run(spark, t, rid, new_run_dir(spark, "sync_udemy_feed"))


def sync_coursera_feed(spark, base, run_id: int | None = None):
    """Import one positional-feed run (default: the first in request order)."""
    t = FeedTables(spark, base)
    rid = run_id if run_id is not None else _first_run_of(t, "coursera")
    return sync_run(spark, t, rid, new_run_dir(spark, "sync_coursera_feed"))


def replay_sync_runs(spark, base, state_dir: str | None = None):
    """Apply all valid runs in request order; the final catalog."""
    return replay_runs(spark, FeedTables(spark, base),
                       state_dir or new_run_dir(spark, "replay_sync_runs"))


# Importing from files ---------------------------------------------------------------

def import_files(spark: SparkSession, files: DataFrame, catalog: DataFrame,
                 state_dir: str | None = None) -> DataFrame:
    """Import feed files into ``catalog`` in request order; the merged catalog.

    ``files`` has one row per file: run_id, source_name, requested_at and path.
    Files of unknown sources are left out.  All other paths must exist before
    anything is imported.  ``state_dir`` keeps what ``replay_runs`` keeps there,
    so a stopped import resumes after the last applied file, and a table
    ``file_report`` with the lines processed and skipped and the courses
    inserted and modified by each file.
    """
    state_dir = state_dir or new_run_dir(spark, "import_files")
    paths = {r["run_id"]: r["path"] for r in files.select("run_id", "path").collect()}
    readers = {"udemy": (read_headered_csv, UDEMY_ROWS), "coursera": (read_positional_text, COURSERA_LINES)}
    read = {importer: [spark.createDataFrame([], schema)] for importer, (_, schema) in readers.items()}
    for run_id, importer, _ in ordered_valid_runs(files):
        read[importer].append(readers[importer][0](spark, paths[run_id], run_id))
    tables = FeedTables(spark, runs=files, catalog=catalog, rows=reduce(DataFrame.unionByName, read["udemy"]),
                        lines=reduce(DataFrame.unionByName, read["coursera"]))
    merged = replay_runs(spark, tables, state_dir)
    if applied_runs(spark, state_dir):
        (read_progress(spark, state_dir).join(files.select("run_id", F.col("path").alias("file")), "run_id")
         .select("file", "run_id", "importer", "processed", "skipped", "upserted", "modified")
         .write.mode("overwrite").parquet(f"{state_dir}/file_report"))
    return merged


def import_file(spark: SparkSession, source_name: str, path: str, catalog: DataFrame, run_ts: dt.datetime,
                state_dir: str | None = None) -> DataFrame:
    """Import one feed file; ``source_name`` is udemy or coursera in any case."""
    files = spark.createDataFrame([(1, source_name, run_ts, path)],
                                  "run_id long, source_name string, requested_at timestamp, path string")
    if not ordered_valid_runs(files):
        raise ValueError(f"no importer for source {source_name!r}")
    return import_files(spark, files, catalog, state_dir)


#: DuckDB statement giving dispatch_sync_runs over the same tables.
DISPATCH_SYNC_RUNS_SQL = """
SELECT run_id, source_name,
       CASE lower(source_name) WHEN 'udemy' THEN 'udemy' WHEN 'coursera' THEN 'coursera' END AS importer,
       CASE WHEN lower(source_name) IN ('udemy', 'coursera') THEN NULL ELSE 'Unknown source' END AS error
FROM sync_runs
"""

_CLEAN = "trim(trim(replace(coalesce({c}, ''), chr(65279), ''), __WS__), '\"')"

#: DuckDB statement giving classify_udemy_levels over the same tables.
CLASSIFY_UDEMY_LEVELS_SQL = """
SELECT line_no,
       CASE WHEN s LIKE '%beginner%' THEN 'beginner' WHEN s LIKE '%intermediate%' THEN 'intermediate'
            WHEN s LIKE '%advanced%' THEN 'advanced' ELSE 'unknown' END AS level
FROM (SELECT line_no, lower(__LEVEL__) AS s FROM udemy_rows)
""".replace("__LEVEL__", _CLEAN.format(c="level")).replace("__WS__", "'" + UNICODE_WS + "'")

#: DuckDB statement giving normalize_udemy_urls over the same tables.
NORMALIZE_UDEMY_URLS_SQL = """
WITH a AS (SELECT line_no, __URL__ AS s FROM udemy_rows),
b AS (SELECT line_no,
        CASE WHEN s = '' OR starts_with(s, 'http://') OR starts_with(s, 'https://') THEN s
             WHEN starts_with(s, '/') THEN 'https://www.udemy.com' || s
             WHEN starts_with(s, 'www.') THEN 'https://' || s ELSE s END AS s FROM a),
c AS (SELECT line_no, split_part(split_part(s, '#', 1), '?', 1) AS s FROM b)
SELECT line_no, CASE WHEN ends_with(s, '/') THEN s[1:length(s) - 1] ELSE s END AS accessLink FROM c
""".replace("__URL__", _CLEAN.format(c="course_url")).replace("__WS__", "'" + UNICODE_WS + "'")
