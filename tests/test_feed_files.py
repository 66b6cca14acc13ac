"""Reading feed files in blocks and importing them.  All feed content here is made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import random

import pytest
from pyspark.errors import AnalysisException

from curricula.plans import ingest as I
from curricula.schema import CATALOG, UDEMY_FIELDS
from curricula.sources.feeds import read_headered_csv, read_positional_text

NAMES = ["id", "title", "desc", "course_url", "extra"]
RUN = dt.datetime(2024, 6, 1)


@pytest.fixture
def small_blocks(spark):
    """Split files into blocks of the given number of bytes."""
    kept = {}

    def split(size: int) -> None:
        for name, value in (("maxPartitionBytes", size), ("openCostInBytes", 0), ("minPartitionNum", 1)):
            kept.setdefault(name, spark.conf.get(f"spark.sql.files.{name}", None))
            spark.conf.set(f"spark.sql.files.{name}", value)

    yield split
    for name, value in kept.items():
        spark.conf.unset(f"spark.sql.files.{name}") if value is None else spark.conf.set(f"spark.sql.files.{name}", value)


@pytest.mark.parametrize("block", [40, 333, 10_000_000])
def test_quoted_line_breaks_over_blocks_and_files(spark, tmp_path, small_blocks, block):
    rng, want = random.Random(block), []
    for n, end in enumerate(["\n", "\r\n"]):
        rows = [["".join(rng.choices(["a", "é", '"', ",", "\n", "\r\n", " ", "漢"], k=rng.randint(0, 12))) for _ in NAMES]
                for _ in range(60)]
        want += rows
        with open(tmp_path / f"part{n}.csv", "w", newline="", encoding="utf-8-sig" if n else "utf-8") as out:
            order = [4, 3, 2, 1, 0] if n else range(5)  # columns go by name
            csv.writer(out, lineterminator=end).writerows([[row[i] for i in order] for row in [NAMES, *rows]])
    small_blocks(block)
    read = read_headered_csv(spark, str(tmp_path), 7)
    assert read.columns == ["line_no", "run_id", *UDEMY_FIELDS]
    got = read.orderBy("line_no").collect()
    assert [[r[n] or "" for n in NAMES[:-1]] for r in got] == [row[:-1] for row in want]
    assert {(r["run_id"], r["language"]) for r in got} == {(7, None)}


def test_positional_lines_end_at_every_break(spark, tmp_path, small_blocks):
    lines = ["a,b", '"open', "", " c ", "d"] * 30
    (tmp_path / "x.csv").write_bytes("".join(line + end for line, end in zip(lines, ["\n", "\r", "\r\n"] * 50, strict=True)).encode())
    small_blocks(50)
    got = read_positional_text(spark, str(tmp_path / "x.csv"), 1).orderBy("line_no").collect()
    assert [r["line"] for r in got] == lines


def test_bad_files(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_headered_csv(spark, str(tmp_path / "none.csv"), 1)
    (tmp_path / "cut.csv").write_text('id,title\n1,"never closed\n')
    with pytest.raises(ValueError, match="ends inside a quoted field"):
        read_headered_csv(spark, str(tmp_path / "cut.csv"), 1)
    (tmp_path / "empty.csv").write_text("")
    assert read_headered_csv(spark, str(tmp_path / "empty.csv"), 1).count() == 0


def test_import_in_request_order(spark, tmp_path):
    def udemy(name: str, *rows: str) -> str:
        (tmp_path / name).write_text("\n".join(["id,title,course_url,language", *rows]) + "\n")
        return str(tmp_path / name)

    later = udemy("a.csv", '1,"Spark,\nagain",/course/spark/,English', "2,No link,,English")
    first = udemy("b.csv", "1,Spark,/course/spark/,English", "1,Spark 2,/course/spark?x=1,English", "3,SQL,/course/sql,")
    files = spark.createDataFrame([(1, "UDEMY", RUN, later), (2, "udemy", RUN - dt.timedelta(1), first),
                                   (3, "edx", RUN, "not/there.csv")],
                                  "run_id long, source_name string, requested_at timestamp, path string")
    state = str(tmp_path / "state")
    merged = I.import_files(spark, files, spark.createDataFrame([], CATALOG), state).collect()
    assert {(r["accessLink"], r["title"], r["createdAt"], r["updatedAt"]) for r in merged} == {
        ("https://www.udemy.com/course/spark", "Spark,\nagain", RUN - dt.timedelta(1), RUN),
        ("https://www.udemy.com/course/sql", "SQL", RUN - dt.timedelta(1), RUN - dt.timedelta(1))}
    report = {tuple(r) for r in spark.read.parquet(f"{state}/file_report").collect()}
    assert report == {(first, 2, "udemy", 3, 0, 2, 0), (later, 1, "udemy", 2, 1, 0, 1)}
    with pytest.raises(ValueError, match="no importer"):
        I.import_file(spark, "edx", first, spark.createDataFrame([], CATALOG), RUN)
    assert I.import_file(spark, "Udemy", first, spark.createDataFrame([], CATALOG), RUN).count() == 2
