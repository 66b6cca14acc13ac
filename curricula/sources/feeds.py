"""Readers for raw feed files as the course providers deliver them.

Large files are read by many tasks.  A quoted CSV field may contain line
breaks, so whether a line begins a record depends on all quotes before it.  One
pass counts the quotes of every block; their running sum tells which blocks
begin inside a field.  The second pass then puts records together block by
block, and only the few records that cross a block border are joined afterwards.

``line_no`` rises with the place in the file, over all files of a path in the
order of their names, so the import can pick the last line per key.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curricula.schema import UDEMY_FIELDS
from curricula.sources.sinks import stored

RECORDS = "file long, line_no long, part string, record string"
WHOLE, HEAD, TAIL = "whole", "head", "tail"


def read_records(spark: SparkSession, path: str, quoted: bool) -> DataFrame:
    """Records of the text files at ``path``: file, line_no and record.

    With ``quoted`` lines end at line feeds outside double quotes, otherwise at
    every line break.  ``file`` is the line_no at which the record's file
    begins.  A missing path is an error, and so is a file that ends inside quotes.
    """
    sizes = (spark.read.format("binaryFile").load(path)
             .select("_metadata.file_path", "_metadata.file_size").orderBy("file_path").collect())
    lengths = np.array([r["file_size"] + 1 for r in sizes], np.int64)
    starts = dict(zip([r["file_path"] for r in sizes], (np.cumsum(lengths) - lengths).tolist(), strict=True))
    raw = spark.read.text(path, **({"lineSep": "\n"} if quoted else {}))
    odd = F.length(F.regexp_replace("value", '[^"]+', "")) % 2 == 1 if quoted else F.lit(False)
    lines = raw.select("value", "_metadata.file_path", F.col("_metadata.file_block_start").alias("block"), odd.alias("odd"))
    inside = _blocks_inside_quotes(lines) if quoted else frozenset()
    parts = lines.mapInArrow(_put_together(starts, inside), RECORDS)
    whole = parts.where(F.col("part") == WHOLE).select("file", "line_no", "record")
    return whole.unionByName(_join_parts(parts.where(F.col("part") != WHOLE))) if quoted else whole


def _blocks_inside_quotes(lines: DataFrame) -> frozenset[tuple[str, int]]:
    """The blocks of files that begin inside a quoted field, usually none."""
    in_order = Window.partitionBy("file_path").orderBy("block")
    sums = (lines.groupBy("file_path", "block").agg(F.count_if("odd").alias("odd"))
            .withColumn("sum", F.sum("odd").over(in_order))
            .withColumn("last", F.lead("block").over(in_order).isNull()))
    found = (sums.where(((F.col("sum") - F.col("odd")) % 2 == 1) | (F.col("last") & (F.col("sum") % 2 == 1))).collect())
    for r in found:
        if r["last"] and r["sum"] % 2:
            raise ValueError(f"{r['file_path']} ends inside a quoted field")
    return frozenset((r["file_path"], r["block"]) for r in found)


def _put_together(starts: dict[str, int], inside: frozenset[tuple[str, int]]) -> Callable:
    """Lines of whole blocks to records; what crosses a border becomes a head and tails."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, count, held, part, is_open = None, 0, [], WHOLE, False

        def batch_of(file: int, numbers: list | np.ndarray, kinds: list, records: pa.Array | list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(numbers), file)), pa.array(numbers, pa.int64()), pa.array(kinds, pa.string()),
                 pa.array(records, pa.string()) if isinstance(records, list) else records.cast(pa.string())],
                names=["file", "line_no", "part", "record"])

        def unfinished() -> Iterator[pa.RecordBatch]:
            if held:
                yield batch_of(starts[at[0]], [first], [TAIL if part == TAIL else HEAD], ["\n".join(held)])

        first = 0
        for batch in batches:
            files, blocks = batch.column("file_path"), batch.column("block").to_numpy()
            names = files.dictionary_encode()
            codes = names.indices.to_numpy()
            changes = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(codes) != 0)) + 1
            for a, b in zip([0, *changes], [*changes, batch.num_rows], strict=True):
                if a == b:
                    continue
                here = names.dictionary[int(codes[a])].as_py(), int(blocks[a])
                if here != at:
                    yield from unfinished()
                    at, count, held, is_open = here, 0, [], here in inside
                    part = TAIL if is_open else WHOLE
                lines, odd = batch.column("value").slice(a, b - a), batch.column("odd").slice(a, b - a)
                file, number = starts[here[0]], starts[here[0]] + here[1] + count
                count += b - a
                if not is_open and not pc.any(odd).as_py():
                    yield batch_of(file, np.arange(number, number + b - a), [WHOLE] * (b - a), lines)
                    continue
                made = []
                for n, (line, turns) in enumerate(zip(lines.to_pylist(), odd.to_pylist(), strict=True), number):
                    if not held:
                        first = n
                    held.append(line)
                    is_open ^= turns
                    if not is_open:
                        made.append((first, part, "\n".join(held)))
                        held, part = [], WHOLE
                if made:
                    yield batch_of(file, *map(list, zip(*made, strict=True)))
        yield from unfinished()

    return run


def _join_parts(parts: DataFrame) -> DataFrame:
    """Records that cross block borders: each head with the tails up to the next head."""
    in_order = Window.partitionBy("file").orderBy("line_no")
    piece = F.struct("line_no", "record")
    return (parts.withColumn("of", F.count_if(F.col("part") == HEAD).over(in_order))
            .groupBy("file", "of").agg(F.min("line_no").alias("line_no"),
                                       F.array_sort(F.collect_list(piece)).alias("pieces"))
            .select("file", "line_no", F.array_join("pieces.record", "\n").alias("record")))


def read_headered_csv(spark: SparkSession, path: str, run_id: int) -> DataFrame:
    """Read a headered course feed, every field as a string.

    Quoted fields may contain line breaks and doubled quotes.  Columns are found
    by the names in each file's first record; columns that a file lacks are
    null, others are ignored, and so are blank lines.
    """
    records = stored(read_records(spark, path, quoted=True), "feed-records")
    layouts = defaultdict(list)
    for r in records.where(F.col("line_no") == F.col("file")).collect():
        layouts[tuple(next(csv.reader([r["record"].lstrip("\ufeff").rstrip("\r")]), []))].append(r["file"])
    width = max(map(len, layouts), default=1)
    text = F.regexp_replace("record", r"\r\z", "")
    fields = F.from_csv(text, ", ".join(f"c{i} string" for i in range(width)), {"escape": '"', "multiLine": "true"})
    rows = (records.where((F.col("line_no") != F.col("file")) & (text != ""))
            .select("file", "line_no", fields.alias("fields")))

    def named(name: str) -> Column:
        found = F.lit(None).cast("string")
        for layout, files in layouts.items():
            if name in layout:
                found = F.when(F.col("file").isin(files), F.col(f"fields.c{layout.index(name)}")).otherwise(found)
        return found.alias(name)

    return rows.select("line_no", F.lit(run_id).cast("bigint").alias("run_id"), *map(named, UDEMY_FIELDS))


def read_positional_text(spark: SparkSession, path: str, run_id: int) -> DataFrame:
    """Read a header-less positional feed as one row per physical line."""
    return read_records(spark, path, quoted=False).select(
        "line_no", F.lit(run_id).cast("bigint").alias("run_id"), F.col("record").alias("line"))
