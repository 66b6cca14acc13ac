"""How differently the sources of a language use its words.

Two sources are compared by summing, over all common words of their language,
how far apart the words' rates lie; and every source is told which words it
favours most.  Rates depend only on counts, and few distinct counts occur.  So
words are grouped into cells of equal counts, the arithmetic is done once a
cell, and single words come back only for the cells that reach a report.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curricula.sources.sinks import stored

#: Words are stretches of ASCII letters and of all other characters beyond ASCII; only A-Z change case.
_CHARS = np.arange(256, dtype=np.uint8)
IN_WORDS = np.where(np.isin(_CHARS, [*range(0x41, 0x5B)]), _CHARS + 32,
                    np.where(np.isin(_CHARS, [*range(0x61, 0x7B), *range(0x80, 0x100)]), _CHARS, 32)).astype(np.uint8)
#: Rates are whole numbers of this many parts.
PARTS = 1_000_000_000
#: About so many bytes of text are counted at once.
BYTES_AT_ONCE = 16 << 20
#: So many rates, of all sources for some terms, are compared at once.
RATES_AT_ONCE = 50_000


def _words(texts: pa.Array) -> pa.Array:
    """A list of lower-case words for each text; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    texts = texts.take(pa.array(range(len(texts))))  # a buffer of its own, as these may be part of a larger one
    _, offsets, data = texts.buffers()
    plain = IN_WORDS[np.frombuffer(data, np.uint8)] if data is not None else np.empty(0, np.uint8)
    return pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(plain)))


def _tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers in ascending order and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.diff(values, prepend=-1))
    return values[first], np.diff(first, append=len(values))


def _smaller(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = max(1, batch.num_rows * BYTES_AT_ONCE // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _smaller(batches):
        groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], names=["lang", "source"])
        names: dict[tuple, int] = {}
        of = np.array([names.setdefault((g["lang"], g["source"]), len(names)) for g in groups.to_pylist()], np.int64)
        lists = _words(batch.column("text"))
        words = lists.flatten().dictionary_encode()
        size, code = max(len(words.dictionary), 1), words.indices.to_numpy().astype(np.int64)
        row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(lists).to_numpy())
        cells, n = _tally(of[row] * size + code)
        once, _ = _tally(row * size + code)  # each word once a document
        _, documents = _tally(of[once // size] * size + once % size)
        lang, source = (pa.array([name[i] for name in names], pa.string()) for i in (0, 1))
        real = words.dictionary.take(pa.array(cells % size)).cast(pa.string())
        found = pa.RecordBatch.from_arrays(
            [lang.take(pa.array(cells // size)), source.take(pa.array(cells // size)), real, pa.array(n, pa.int64()),
             pa.array(documents, pa.int64())], names=["lang", "source", "term", "n", "documents"])
        yield found.filter(pc.not_equal(real, ""))
        none = pa.array(np.zeros(len(names), np.int64))
        yield pa.RecordBatch.from_arrays([lang, source, pa.array([""] * len(names), pa.string()), none, none],
                                         names=found.schema.names)


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and documents, with an empty term of count 0 for every group."""
    known = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
                        "text")
    return (known.mapInArrow(_count, "lang string, source string, term string, n long, documents long")
            .repartition("lang", "term")  # serves this grouping and all others by term
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def _rate(count: str, total: str) -> str:
    """Parts of a group's words that a word with ``count`` makes up, smoothed; null where no word is common."""
    # The product fits 64 bits up to nine thousand million occurrences.
    return (f"(1 + if({count} < 9000000000, {PARTS} * ({count} + 2) div nullif({total} + 2 * terms, 0), "
            f"{PARTS} * cast({count} + 2 as decimal(28, 0)) div nullif(cast({total} as decimal(28, 0)) + 2 * terms, 0)))")


def _gap(p: str, q: str) -> str:
    """How far two rates lie apart, as a whole number."""
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def source_divergence(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """Compare all sources of a language, and list the words each of them favours.

    ``docs`` has text, lang and source; nulls count as empty strings, other
    columns are ignored and repeated rows are counted as often as they occur.
    A language's common terms are those in at least ``least_documents`` of its
    documents.  Result: lang, source, part, item, value and rank (from 1, by
    value descending, then item in UTF-8 order).  Part ``pair`` has every other
    source of the language and the summed gap between the two (0 where no term
    is common).  Part ``term`` has the ``top`` terms that the source uses more
    often than its language.  An empty table gives an empty result.
    """
    same_term = Window.partitionBy("lang", "term")
    counts = stored(term_counts(docs)
                    .withColumn("in_lang", F.sum("n").over(same_term))
                    .withColumn("spread", F.sum("documents").over(same_term))
                    .withColumn("first", F.row_number().over(same_term.orderBy("source")) == 1)
                    .where((F.col("spread") >= least_documents) | (F.col("term") == "")), "term-counts")
    kept = counts.where("term != ''").select("lang", "source", "term", "n", "in_lang", "first")
    langs = kept.where("first").groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("of_lang"))
    sizes = stored(counts.where("term = ''").select("lang", "source")
                   .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                   .join(langs, "lang", "left").na.fill(0), "group-sizes")
    parts = _pairs(kept, sizes).unionByName(_favoured(kept, sizes, top))
    return parts.select("lang", "source", "part", "item", "value", F.col("rank").cast("int").alias("rank"))


def _favoured(kept: DataFrame, sizes: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms that each group favours, found through cells of equal counts."""
    group = Window.partitionBy("lang", "source")
    falling = group.orderBy(F.desc("value"))
    cells = (kept.groupBy("lang", "source", "n", "in_lang").agg(F.count(F.lit(1)).alias("members"))
             .join(sizes, ["lang", "source"])
             .withColumns({"p": F.expr(_rate("n", "total")), "q": F.expr(_rate("in_lang", "of_lang"))}).where("p > q")
             .withColumn("value", F.expr(_gap("p", "q"))))
    # A cell can only matter if fewer than ``top`` terms lie in cells of higher value; equal values count together.
    above = F.coalesce(F.sum("members").over(falling.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cells = (cells.withColumn("place", F.rank().over(falling)).where(F.col("place") <= top)
             .withColumn("above", above).where(F.col("above") < top)
             .select("lang", "source", "n", "in_lang", "value"))
    # Stored, so that Spark knows how few they are and sends them to the terms, not all terms to every executor.
    cells = stored(cells, "favoured-cells")
    return (kept.join(cells, ["lang", "source", "n", "in_lang"])
            .withColumn("rank", F.row_number().over(group.orderBy(F.desc("value"), "term"))).where(F.col("rank") <= top)
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))


def _pairs(kept: DataFrame, sizes: DataFrame) -> DataFrame:
    """Every pair of sources of a language with the summed gap over all its common terms.

    What a term adds for two sources that both use it is worked out in blocks
    of terms.  Terms that only one of them or neither uses follow from how many
    terms each source uses how often.
    """
    def side(df: DataFrame, name: str, *own: str) -> DataFrame:
        return df.select(*[c for c in df.columns if c not in ("source", *own)], F.col("source").alias(name),
                         *[F.col(c).alias(f"{c}_{name}") for c in own])

    groups = sizes.select("lang", "source", "terms", F.expr(_rate("0", "total")).alias("zero"))
    sources = sizes.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
    block = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") * F.col("sources") / RATES_AT_ONCE))
    rated = (kept.join(sizes.join(sources, "lang"), ["lang", "source"])
             .select("lang", "source", "term", block.alias("block"), F.expr(_rate("n", "total")).alias("rate"),
                     F.expr(_rate("0", "total")).alias("zero")))
    both = rated.groupBy("lang", "block").applyInArrow(_common_gaps, "lang string, a string, b string, value long")
    cells = rated.groupBy("lang", "source", "rate").agg(F.count(F.lit(1)).alias("members"))
    pairs = side(groups, "a", "zero").join(side(groups.drop("terms"), "b", "zero"), "lang").where("a < b")
    of_a, of_b = (f"members * ({_gap('rate', zero)} - {_gap('zero_a', 'zero_b')})" for zero in ("zero_b", "zero_a"))
    of_none = f"coalesce(terms * {_gap('zero_a', 'zero_b')}, 0)"
    values = [both,
              side(cells, "a").join(pairs, ["lang", "a"]).selectExpr("lang", "a", "b", f"{of_a} as value"),
              side(cells, "b").join(pairs, ["lang", "b"]).selectExpr("lang", "a", "b", f"{of_b} as value"),
              pairs.selectExpr("lang", "a", "b", f"{of_none} as value")]
    summed = reduce(DataFrame.union, values).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                             F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (summed.select("lang", ways.alias("way"), "value").select("lang", "way.*", "value")
            .withColumn("rank", F.row_number().over(order))
            .select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank"))


def _common_gaps(block: pa.Table) -> pa.Table:
    """For each two sources, what the terms that both use add beyond the values for unused terms."""
    block = block.combine_chunks()
    names = sorted(set(block.column("source").to_pylist()), key=str.encode)
    source = pc.index_in(block.column("source"), pa.array(names, block.schema.field("source").type)).to_numpy()
    term = block.column("term").combine_chunks().dictionary_encode()
    rates = np.zeros((len(names), len(term.dictionary)), np.int64)  # 0: not used
    rates[source, term.indices.to_numpy()] = block.column("rate").to_numpy()
    zero = np.zeros(len(names), np.int64)
    zero[source] = block.column("zero").to_numpy()

    def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) * (p - q) // np.maximum(p + q, 1)

    found = []
    for i in range(len(names) - 1):
        p, q, z = rates[i], rates[i + 1:], zero[i + 1:, None]
        added = gap(p, q) - gap(p, z) - gap(zero[i], q) + gap(zero[i], z)
        found.append(np.where((p > 0) & (q > 0), added, 0).sum(axis=1))
    a, b = np.triu_indices(len(names), 1)
    listed = pa.array(names, pa.string())
    return pa.table({"lang": pa.array([block.column("lang")[0].as_py()] * len(a), pa.string()),
                     "a": listed.take(pa.array(a)), "b": listed.take(pa.array(b)),
                     "value": pa.array(np.concatenate(found) if found else [], pa.int64())})
