"""Mixing of sources to target shares by entropy balancing.

Each source gets a target in words.  Documents are then reweighted as little as
possible (in relative entropy) so that the words of every source meet its
target.  The convex dual of that problem has one multiplier per source and
makes every rate an exponential tilt, ``exp(multiplier * lean)``, held below the
repeat limit.  ``lean`` grows with a document's length towards one, so long
documents carry more of the change than short ones.  Newton steps on the dual
run as Spark aggregations over the counts of documents per source and size, and
the rates are finally rounded to whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curricula.operators.ranking import rank_within
from curricula.sources.sinks import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, most: float) -> DataFrame:
    """Target words of every source from (key, size, n), one row per key.

    Sources in order of their keys weigh ``weights``, repeating, and share
    ``budget`` times all words.  None gets over ``most`` times its own words;
    what is cut off goes to the others by weight.
    """
    every = Window.partitionBy()
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "key")
    place = F.row_number().over(Window.orderBy("key")) - 1
    words = (sizes.groupBy("key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"),
                                      F.sum("n").alias("documents"))
             .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                (place % len(weights) + 1).cast("int")))
             .withColumn("room", most * F.col("source_size")))
    # Sources fill up in order of room per weight; each is asked what those not yet full would get.
    left = budget * F.sum("source_size").over(every) - (F.sum("room").over(by_room) - F.col("room"))
    sharing = F.sum("weight").over(every) - F.sum("weight").over(by_room) + F.col("weight")
    full = words.withColumn("full", left * F.col("weight") / sharing >= F.col("room"))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    rest = (budget * F.sum("source_size").over(every)
            - F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(every), F.lit(0.0)))
    target = F.when(F.col("full"), F.col("room")).otherwise(rest * F.col("weight") / open_weight)
    return full.select("key", "source_size", "documents", target.alias("target"), "full")


def _balance(sizes: DataFrame, targets: DataFrame, most: float, steps: int, precision: float) -> DataFrame:
    """(key, size, n, rate): rates whose words meet the targets, by safeguarded Newton steps."""
    average = F.col("source_size") / F.col("documents")
    lean = F.col("size") / (F.col("size") + average)
    rate = F.when(F.col("full"), F.lit(float(most))).otherwise(
        F.least(F.lit(float(most)), F.exp(F.col("multiplier") * lean)))
    state = targets.withColumns({"multiplier": F.lit(0.0), "low": F.lit(None).cast("double"),
                                 "high": F.lit(None).cast("double")})
    for _ in range(steps):
        tilted = sizes.join(state, "key").withColumn("rate", rate)
        words = F.col("n") * F.col("size") * F.col("rate")
        sums = tilted.groupBy("key").agg(
            F.sum(words).alias("words"),
            F.sum(F.when(F.col("rate") < most, words * lean).otherwise(0.0)).alias("slope"))
        off = F.col("words") - F.col("target")
        state = stored(state.join(sums, "key").withColumn("off", F.when(F.col("full"), 0.0).otherwise(off)),
                       "multipliers")
        worst = state.agg(F.max(F.abs("off") / F.greatest("target", F.lit(1.0)))).first()[0]
        if worst is None or worst <= precision:
            break
        at = F.col("multiplier")
        low = F.when(F.col("off") < 0, at).otherwise(F.col("low"))
        high = F.when(F.col("off") > 0, at).otherwise(F.col("high"))
        newton = at - F.try_divide(F.col("off"), F.col("slope"))
        inside = (newton > F.coalesce("low", newton - 1)) & (newton < F.coalesce("high", newton + 1))
        halved = F.coalesce((F.col("low") + F.col("high")) / 2,
                            F.when(F.col("off") < 0, 2 * F.abs(at) + 1).otherwise(-2 * F.abs(at) - 1))
        state = (state.withColumns({"low": low, "high": high})
                 .withColumn("multiplier", F.when(F.col("off") == 0, at).when(inside, newton).otherwise(halved))
                 .drop("words", "slope", "off"))
    return sizes.join(state, "key").select("key", "size", "n", rate.alias("rate"), "source_size", "target")


def _copies(rates: DataFrame, most: int) -> DataFrame:
    """Whole copies per (key, size): running totals are rounded, then one copy closes most of the gap."""
    down = Window.partitionBy("key").orderBy(F.col("size").desc())
    upto = F.round(F.sum(F.col("n") * F.col("rate")).over(down))
    plan = (rates.withColumn("upto", upto)
            .withColumn("copies", F.least(F.col("upto") - F.coalesce(F.lag("upto").over(down), F.lit(0.0)),
                                          most * F.col("n")).cast("long")).drop("upto"))
    for _ in range(2):
        plan = stored(plan, "copies")
        gap = (plan.groupBy("key").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap")))
        fits = F.when(F.col("gap") > 0, F.col("copies") < most * F.col("n")).otherwise(F.col("copies") > 0)
        after = F.abs(F.abs("gap") - F.col("size"))
        fix = (plan.join(gap, "key").where(fits & (after < F.abs("gap")))
               .groupBy("key").agg(F.min(F.struct(after.alias("after"), "size", F.signum("gap").alias("more"))).alias("fix"))
               .select("key", "fix.size", "fix.more"))
        plan = (plan.join(fix, ["key", "size"], "left")
                .withColumn("copies", F.col("copies") + F.coalesce("more", F.lit(0)).cast("long")).drop("more"))
    return plan


def plan_mix(rows: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, most: int = 2,
             steps: int = 30, precision: float = 1e-4) -> DataFrame:
    """Add source_size, target and copies to ``rows`` (doc_id, source, size in words, anything else).

    ``copies`` (0 to ``most``) says how often the mix takes the row.  Sources are
    ordered by code point with null last.  Each source's words come within about
    one document of its target.  Documents of one source and size are
    interchangeable; a hash of doc_id picks those that get the extra copy, so
    reruns agree.  Rows without words take no copy unless their source is taken
    whole.  An empty table gives an empty result.
    """
    key = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("t"))
    rows = rows.withColumn("_key", key)
    sizes = stored(rows.groupBy(F.col("_key").alias("key"), "size").agg(F.count(F.lit(1)).alias("n")), "sizes")
    targets = source_targets(sizes, weights, budget, most)
    plan = stored(_copies(_balance(sizes, targets, most, steps, precision), most), "copies")
    ranked = rank_within(rows, ["_key", "size"], [F.xxhash64("doc_id"), F.col("doc_id")], "_rank")
    taken = F.floor(F.col("copies") / F.col("n")) + (F.col("_rank") <= F.col("copies") % F.col("n")).cast("long")
    return (ranked.join(plan.withColumnsRenamed({"key": "_key"}), ["_key", "size"])
            .withColumn("copies", taken).drop("_key", "_rank", "n", "rate"))


def mix_documents(docs: DataFrame, **options: object) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it; same columns, all of them kept."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    kept = stored(docs.select(F.struct(*columns).alias("doc"), F.monotonically_increasing_id().alias("row"),
                              word_count(F.col("text")).alias("size")), "documents-to-mix")
    plan = plan_mix(kept.select("row", "doc.doc_id", "doc.source", "size"), **options)
    copies = stored(plan.where("copies > 0").select("row", "copies"), "copies")
    return (kept.join(copies, "row")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("doc.*"))
