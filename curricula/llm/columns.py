"""Columns computed by Python, a few rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

ROWS_AT_ONCE = 256


def add_columns(df: DataFrame, source: str, compute: Callable[[list], list], fields: dict,
                drop: tuple[str, ...] = ()) -> DataFrame:
    """Append columns computed by Python from the column ``source``, a few rows at a time.

    A dotted ``source`` names a field of a struct column.

    ``compute`` takes the values of ``source`` as bytes (strings in UTF-8; null
    stays None) and returns one list per entry of ``fields``, which maps names
    to (Spark type, Arrow type).  Input columns of those names are replaced;
    ``drop`` names input columns that the result does without.
    """
    kept = df.drop(*[name for name in fields if name != source])
    names = [c for c in kept.columns if c not in drop and c not in fields]
    schema = StructType([kept.schema[c] for c in names]
                        + [StructField(name, kind) for name, (kind, _) in fields.items()])
    arrow = [kind for _, kind in fields.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                first, *fields_below = source.split(".")
                texts = part.column(first)
                for field in fields_below:
                    texts = pc.struct_field(texts, field)
                if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type):
                    texts = texts.cast(pa.large_binary())
                made = [pa.array(values, kind)
                        for values, kind in zip(compute(texts.to_pylist()), arrow, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in names] + made,
                                                 names=names + list(fields))

    return kept.mapInArrow(run, schema)
