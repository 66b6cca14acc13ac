"""Streaming jobs: restart from saved progress answers each input exactly once
and ends where the batch jobs end."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from curricula.plans import ingest as I
from curricula.streaming import feeds as FS


def _stage(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_feed_stream_restart_and_redelivery(spark, data_root):
    base = f"{data_root}/sf0.001"
    tables = I.FeedTables(spark, base)
    order = [r[0] for r in I.ordered_valid_runs(tables.runs)]
    udemy, coursera = tempfile.mkdtemp(prefix="u-"), tempfile.mkdtemp(prefix="c-")
    state = tempfile.mkdtemp(prefix="state-")

    def deliver(runs, tag):
        for i, run in enumerate(runs):
            _stage(tables.rows.filter(F.col("run_id") == run), udemy, f"{tag}{i:02d}-{run}")
            # The second feed's files come in halves, which land in different batches.
            for half in (0, 1):
                part = (F.col("run_id") == run) & (F.col("line_no") % 2 == half)
                _stage(tables.lines.filter(part), coursera, f"{tag}{i:02d}-{run}-{half}")

    def run_stream():
        return FS.ingest_stream(spark, f"{udemy}/*", f"{coursera}/*", tables.runs, tables.catalog,
                                state, max_files_per_trigger=1)

    deliver(order[:3], "a")
    run_stream()
    deliver(order[3:], "b")
    streamed = run_stream()
    replayed = I.replay_runs(spark, I.FeedTables(spark, base), tempfile.mkdtemp(prefix="replay-"))
    cols = ["id", "title", "accessLink", "createdAt", "updatedAt"]
    assert sorted(map(tuple, streamed.select(*cols).collect())) == \
        sorted(map(tuple, replayed.select(*cols).collect()))
    deliver(order[:1], "c")
    again = run_stream()
    assert sorted(map(tuple, again.select(*cols).collect())) == \
        sorted(map(tuple, replayed.select(*cols).collect()))
    assert I.read_progress(spark, state).count() == len(order)
