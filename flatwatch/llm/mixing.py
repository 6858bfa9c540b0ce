"""Mix the documents of several sources to target weights.

A source's target, in words, sets how often each of its documents is taken:
every document gets the whole copies that are certain, and the remainder is a
Pareto order sample.  Each document draws random odds, they are divided by its
inclusion odds, and the smallest are taken until the remainder is filled.

The cut through that order is found by summing words over ever finer ranges
of it, so no source is sorted or held in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flatwatch.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: Size of the mix in words, as a share of all words.
TOTAL_SHARE = 1.5
MOST_COPIES = 2
SEED = 17
#: Bits of the sampling order, and how many of them each pass resolves.
ORDER_BITS, PASS_BITS = 48, 12


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per source with its size (source, source_size).

    Sources in code-point order, null last, take the weights in turn.  A
    target stops at ``most_copies`` times the source's size, and what is left
    over goes to the others by weight.  So each target is the smaller of that
    limit and a common level times the weight; the level is the highest one
    reached when sources are filled in the order in which they become full.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1
    limited = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn(
        "most", F.col("source_size") * float(most_copies))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * total_share
    before = F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("most")
    level = limited.withColumn("level", (total - before) / F.sum("weight").over(rest))
    return level.withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight"))).select(
        "source", "source_size", "target")


def _order(chance: Column, seed: int) -> Column:
    """Random odds over inclusion odds as a whole number below 2**ORDER_BITS.

    With u drawn and chance c, the quotient is q = u (1 - c) / ((1 - u) c);
    q / (1 + q) keeps the order and lies between 0 and 1.
    """
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5) / float(1 << 52)
    ahead, behind = u * (1 - chance), (1 - u) * chance
    return F.least(F.floor(ahead / (ahead + behind) * float(1 << ORDER_BITS)), F.lit((1 << ORDER_BITS) - 1)).cast("long")


def mixing_plan(docs: DataFrame, seed: int = SEED, **targets) -> DataFrame:
    """One row per source: source, source_size, target, whole copies, chance of one more, and the order's cut."""
    scratch = Scratch(docs.sparkSession, "mixing")
    sized = docs.select("source", "doc_id", F.xxhash64("text").alias("text"), word_count().alias("size"))
    sizes = scratch.write(docs.groupBy("source").agg(F.sum(word_count()).alias("source_size")), "sizes")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = source_targets(sizes, **targets).withColumn("whole", F.floor(times + 1e-12)).withColumn(
        "chance", F.greatest(times - F.col("whole"), F.lit(0.0))).withColumn("cut", F.lit(0).cast("long")).withColumn(
        "missing", F.col("chance") * F.col("source_size"))
    plan = scratch.write(plan, "plan-0")
    names = plan.columns
    ordered = scratch.write(_with_plan(sized, plan.select("source", "chance")).filter(
        "chance > 0 and size > 0").select("source", "size", _order(F.col("chance"), seed).alias("order")), "ordered")
    for step, width in enumerate(range(ORDER_BITS - PASS_BITS, -1, -PASS_BITS), 1):
        inside = _with_plan(ordered, plan.select("source", "cut", "missing")).filter(
            (F.col("order") >= F.col("cut")) & (F.col("order") < F.col("cut") + (1 << (width + PASS_BITS))))
        parts = inside.groupBy("source", "cut", "missing", F.shiftright("order", width).alias("part")).agg(
            F.sum("size").alias("words"))
        before = F.sum("words").over(Window.partitionBy("source").orderBy("part")) - F.col("words")
        # The range in which the target is reached; of the last, finest ones, the near side of it.
        reached = parts.withColumn("before", before).filter("before + words >= missing and before < missing")
        near = F.when(F.col("missing") - F.col("before") >= F.col("words") / 2, 1).otherwise(0) if width == 0 else F.lit(0)
        found = reached.select(F.col("source").alias("_source"), ((F.col("part") + near) * (1 << width)).alias("_cut"),
                               (F.col("missing") - F.col("before")).alias("_missing"))
        plan = scratch.write(plan.join(found, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn(
            "cut", F.coalesce("_cut", "cut")).withColumn("missing", F.coalesce("_missing", "missing")).select(*names),
            f"plan-{step}")
    scratch.remove("ordered")
    return plan.drop("missing")


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnRenamed("source", "_plan_source")
    return rows.join(plan, rows["source"].eqNullSafe(plan["_plan_source"])).drop("_plan_source")


def copies_taken(docs: DataFrame, seed: int = SEED, **targets) -> DataFrame:
    """Per row: doc_id, size, source_size, target, taken (words) and copies.

    A null text has size 0.  Equal rows share their draw and are taken alike.
    The draw depends on ``seed``, doc_id and text alone, so reruns agree.
    """
    plan = mixing_plan(docs, seed, **targets)
    sized = docs.select("source", "doc_id", F.xxhash64("text").alias("text"), word_count().alias("size"))
    return _with_plan(sized, plan).withColumn("copies", _copies(seed)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def _copies(seed: int) -> Column:
    chosen = (F.col("chance") > 0) & (_order(F.col("chance"), seed) < F.col("cut"))
    return (F.col("whole") + F.when(chosen, 1).otherwise(0)).cast("long")


def mix_sources(docs: DataFrame, seed: int = SEED, **targets) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its columns unchanged."""
    plan = mixing_plan(docs, seed, **targets)
    rows = docs.select(F.struct("*").alias("row"), "source", "doc_id", F.xxhash64("text").alias("text"))
    return _with_plan(rows, plan).withColumn("copies", _copies(seed)).filter("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")
