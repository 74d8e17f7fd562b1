"""Mixing sources to target weights by hash thresholds.

Every document has a place on a hash scale.  A source that may give only a
part of its words gives the documents below a threshold on that scale.  The
threshold is found from histograms of words by hash bucket: the bucket in
which the budget ends is split into finer buckets, twice, and nothing is
ever sorted.  The result depends on the rows alone, not on how they are
partitioned, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipwise.llm.frames import small_side
from shipwise.llm.text import word_count
from shipwise.operators.ids import assign_dense_ids
from shipwise.session import cut_lineage

# Each level of the histograms looks at the next 12 bits of the hash.
LEVEL_BITS, LEVELS = 12, 3


def hash_place(*columns: str) -> Column:
    """A document's place on the hash scale: the top 36 bits of a hash."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - LEVEL_BITS * LEVELS)


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: float = 2,
) -> DataFrame:
    """Words that each source gives to the mix.

    ``sizes`` holds ``source`` and ``size`` of every document.  The mix has
    ``share`` times all words.  Sources in code-point order (null last) weigh
    ``weights``, repeated.  A source gives at most ``max_repeats`` times its
    words; what it can't give is shared again among the others by weight.
    Returns ``source, source_size, target``; no rows for no documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.withColumn("_order", F.struct(F.col("source").isNull(), "source"))
    ranked = assign_dense_ids(totals, "_order", "_rank").drop("_order")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = cut_lineage(
        ranked.withColumn("_weight", F.get(cycle, ((F.col("_rank") - 1) % len(weights)).cast("int"))).drop("_rank")
    )

    most, by_weight = F.col("source_size") * F.lit(float(max_repeats)), F.col("_weight")
    words, weight = ranked.agg(F.sum("source_size"), F.sum("_weight")).first()
    level, full = float(words or 0) * share / (weight or 1.0), 0
    while True:
        capped = most <= by_weight * level
        n, given, open_weight = ranked.agg(
            F.count_if(capped), F.sum(F.when(capped, most)), F.sum(F.when(~capped, by_weight))
        ).first()
        if n == full or not open_weight:
            break
        level, full = (words * share - given) / open_weight, n
    return ranked.select("source", "source_size", F.least(most, by_weight * level).alias("target"))


def hash_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Where on the hash scale each source's budget ends.

    ``sizes`` holds ``source, size, place`` of every document.  Adds to
    ``targets``: ``copies`` (times that every document is taken whole),
    ``threshold`` (documents below it are taken once more; null: none),
    and ``edge_words`` of ``edge_size`` words that the documents exactly at
    the threshold still give.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("copies", copies.cast("bigint"))
    left = F.round(F.col("target")).cast("bigint") - F.col("copies") * F.col("source_size")
    ends = budgets.select(
        F.col("source").alias("_source"), left.alias("_left"), F.lit(0).cast("bigint").alias("_prefix")
    ).where("_left > 0")

    for level in range(1, LEVELS + 1):
        prefix = F.shiftright("place", LEVEL_BITS * (LEVELS - level))
        same = F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright(prefix, LEVEL_BITS) == F.col("_prefix"))
        histogram = (
            sizes.join(ends, same)
            .groupBy("_source", "_left", prefix.alias("_bucket"))
            .agg(F.sum("size").alias("_words"))
        )
        up_to = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
        running = histogram.withColumn("_upto", F.sum("_words").over(up_to))
        before = F.col("_upto") - F.col("_words")
        ends = cut_lineage(
            running.where((F.col("_upto") >= F.col("_left")) & (before < F.col("_left")))
            .select("_source", (F.col("_left") - before).alias("_left"), F.col("_bucket").alias("_prefix"), "_words")
        )
    return budgets.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", "copies",
        F.col("_prefix").alias("threshold"), F.col("_left").alias("edge_words"), F.col("_words").alias("edge_size"),
    )


def words_taken(size: Column, place: Column, plan: str = "plan") -> Column:
    """Words that the mix takes of a document, repeats counted.

    The document at a source's threshold is taken for the words that the
    budget still lacks, so that each source meets its target.  Documents
    that share that place (repeated rows) share those words by size.
    """
    of = lambda name: F.col(f"{plan}.{name}")
    edge = F.floor(size * of("edge_words") / of("edge_size")).cast("bigint")
    once_more = F.when(place < of("threshold"), size).when(place == of("threshold"), edge).otherwise(F.lit(0))
    return size * of("copies") + once_more


def mix_sources(documents: DataFrame, **rules) -> DataFrame:
    """How many words the mix takes of each document.

    Returns ``doc_id, size, source_size, target, taken`` for every row.
    Null texts and texts without words have size 0 and give nothing; null
    is a source of its own; repeated rows count each.  ``rules`` are those
    of :func:`source_targets`.
    """
    sizes = cut_lineage(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                         hash_place("doc_id", "text").alias("place"))
    )
    plan = hash_thresholds(sizes, source_targets(sizes, **rules))
    joined = sizes.join(plan.select(F.struct("*").alias("plan")), F.col("source").eqNullSafe(F.col("plan.source")))
    return joined.select(
        "doc_id", "size", "plan.source_size", "plan.target",
        words_taken(F.col("size"), F.col("place")).alias("taken"),
    )


def mixed_documents(documents: DataFrame, **rules) -> DataFrame:
    """The documents of the mix, with ``taken`` and ``copies`` added.

    ``taken`` is the number of words the mix takes of the document, repeats
    counted, and ``copies`` is that over the document's size.  Documents of
    which it takes nothing are left out.  Columns of ``documents`` that have
    these two names are replaced.
    """
    kept = [c for c in documents.columns if c.lower() not in ("taken", "copies")]
    rows = documents.select(
        F.struct(*kept).alias("row"), F.col("source").alias("source"),
        word_count(F.col("text")).alias("size"), hash_place("doc_id", "text").alias("place"),
    )
    sizes = cut_lineage(rows.select("source", "size", "place"))
    plan = small_side(hash_thresholds(sizes, source_targets(sizes, **rules)))
    joined = rows.join(plan.select(F.struct("*").alias("plan")), F.col("source").eqNullSafe(F.col("plan.source")))
    taken = words_taken(F.col("size"), F.col("place"))
    return joined.select("row.*", taken.alias("taken"), (taken / F.col("size")).alias("copies")).where("taken > 0")
