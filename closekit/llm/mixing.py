"""Mixing sources to target weights with hash thresholds.

Every source gets a budget of words by its weight. Which documents fill it is
decided by a hash of their id: a source takes those below its threshold. The
threshold comes from histograms, one sum of words per source and hash bucket;
only the bucket in which the budget runs out is split further. So no row is
sorted, sources of any size cost the same, and a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closekit.llm.tables import staged

#: Each histogram splits a bucket of the one before into 2**BITS.
BITS, LEVELS = 12, 3
#: What separates words: blanks and the ASCII control characters for white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def position(doc_id: Column) -> Column:
    """Where a document stands in its source: a number below 2**(BITS * LEVELS)."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit("mix")), 64 - BITS * LEVELS)


def budgets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Words each source should give: source, source_size, target.

    `sizes` has a row per source (source, source_size). In code point order,
    null last, sources weigh `weights`, repeating. They share `share` times all
    words, none gives more than `most` times its own, and the excess goes to the
    others by weight. Sources are few, as each has a weight; their table is sorted in one task.
    """
    cycle = F.array(*map(F.lit, weights))
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weighed = sizes.withColumn("weight", F.element_at(cycle, (rank - 1) % len(weights) + 1)).withColumn(
        "limit", F.col("source_size") * F.lit(float(most))
    )
    # those with the lowest limit per weight reach it first; the rest share what is left at one level
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    return weighed.withColumn("level", level).select(
        "source", "source_size", F.least("limit", F.col("weight") * F.max("level").over(everything)).alias("target")
    )


def thresholds(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Each source's budget and how to fill it: source, source_size, target, passes, threshold.

    `docs` has doc_id, source and size (words) and is read once per level. All of
    a source's documents are taken `passes` times, those whose position is below
    `threshold` once more.
    """
    digit = [F.shiftright(position(F.col("doc_id")), BITS * (LEVELS - 1 - n)) % 2**BITS for n in range(LEVELS)]
    rows = docs.select("source", "size", *(d.alias(f"digit{n}") for n, d in enumerate(digit)))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    plan = staged(
        budgets(sizes, weights, share, most)
        .withColumn("passes", passes)
        .withColumn("left", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumn("threshold", F.lit(0).cast("long")),
        "mix-budgets",
    )
    for n in range(LEVELS):
        at = plan.select(F.col("source").alias("of"), "left", "threshold")
        so_far = F.lit(0).cast("long")
        for m in range(n):
            so_far = so_far * 2**BITS + F.col(f"digit{m}")
        buckets = (
            rows.join(at, F.col("source").eqNullSafe(F.col("of")) & (so_far == F.col("threshold")))
            .groupBy("of", f"digit{n}")
            .agg(F.sum("size").alias("words"), F.first("left").alias("budget"))
        )
        up_to = F.sum("words").over(Window.partitionBy("of").orderBy(f"digit{n}"))
        # the bucket in which the budget runs out; after the last split it counts if that comes nearer
        found = (
            buckets.withColumn("before", up_to - F.col("words"))
            .where((F.col("before") <= F.col("budget")) & (F.col("budget") < F.col("before") + F.col("words")))
            .select("of", F.col(f"digit{n}").alias("digit"), (F.col("budget") - F.col("before")).alias("rest"), "words")
        )
        nearer = (F.col("rest") * 2 > F.col("words")).cast("long") if n == LEVELS - 1 else F.lit(0)
        plan = staged(
            plan.join(found, F.col("source").eqNullSafe(F.col("of")), "left").select(
                "source",
                "source_size",
                "target",
                "passes",
                F.coalesce("rest", F.lit(0.0)).alias("left"),
                (F.col("threshold") * 2**BITS + F.coalesce(F.col("digit") + nearer, F.lit(0))).alias("threshold"),
            ),
            "mix-thresholds",
        )
    return plan.drop("left")


def copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """`docs` with mix_copies, how often the mix takes each, and the plan's columns as mix_<name>.

    Repeated rows of one id are taken alike; a document whose source the plan
    lacks is taken no times.
    """
    plan = plan.select(*(F.col(c).alias(f"mix_{c}") for c in plan.columns))
    more = (position(F.col("doc_id")) < F.col("mix_threshold")).cast("int")
    return docs.join(plan, F.col("source").eqNullSafe(F.col("mix_source")), "left").withColumn(
        "mix_copies", F.coalesce(F.col("mix_passes") + more, F.lit(0))
    )
