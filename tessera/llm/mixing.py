"""Mixes sources to target weights by systematic sampling.

Every source has a target size. Its documents are expected in the mix target /
size times each. Going through them, shorter ones first, the expected copies are
summed up from a random offset, and a document is taken once for every whole
number that the sum passes. So a source is taken evenly over its documents of
all sizes, and its total comes close to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import stored
from tessera.operators.joins import checked_broadcast
from tessera.operators.windows import prefix_sum

WORD = r"[^\x20\x09-\x0D]+"
ONE = 1 << 20            # an expected copy, in whole steps
OFFSETS = 64             # random offsets to choose from


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Adds ``target`` to a table of ``source`` and ``source_size``.

    Sources in ascending order, NULL last, have the ``weights`` in turn and
    share the sum of all sizes by them. No target exceeds ``most`` times its
    source's size; what is above is shared again by weight among the others.
    """
    placed = prefix_sum(sources.withColumn("one", F.lit(1).cast("long")), [F.col("source").asc_nulls_last()], "one", "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    weighed = placed.select("source", "source_size", weight.cast("long").alias("weight"),
                            (F.col("source_size") * most).alias("cap"))
    weighed = stored(weighed.withColumn("fills_at", F.col("cap") / F.col("weight")), "sources")
    # With the share of one weight growing from 0, sources reach their caps in this order. If
    # the first k are full, the rest of the total is shared by the other weights; the largest
    # such share over all k is the one at which the targets add up to the total.
    total, weight_sum = weighed.agg(F.sum("source_size"), F.sum("weight")).first()
    filled = prefix_sum(prefix_sum(weighed, ["fills_at", "source"], "cap", "full"), ["fills_at", "source"], "weight", "used")
    later = filled.where(F.col("used") < (weight_sum or 0)).agg(
        F.max((F.lit(total or 0) - F.col("full")) / (F.lit(weight_sum or 0) - F.col("used")))).first()[0]
    share = max((total or 0) / (weight_sum or 1), later or 0.0)
    return weighed.select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("weight") * share).alias("target"))


def _copies(offset: Column) -> Column:
    """Whole numbers that the running sum of expected copies passes with this document."""
    whole = lambda steps: F.shiftright(steps + offset, 20)
    return whole(F.col("until")) - whole(F.col("until") - F.col("expected"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 13) -> DataFrame:
    """``doc_id, size, source_size, target, copies, taken`` of every document.

    ``size`` is the text's number of words (NULL: none), ``copies`` how often
    the document is in the mix, at most ``most`` times, and ``taken`` the words
    that gives. The offset of a source comes from ``seed``: of some random
    ones, the one that brings it closest to its target, since a single very
    long document can be a large part of a source. Reruns give the same
    mix. NULL is a source of its own. Repeated rows count each. Documents are
    read once; after that only ids and sizes are sorted and exchanged.
    """
    sized = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source", F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    expected = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * ONE)).otherwise(0)
    about = stored(sources.select(F.col("source").alias("of_source"), "source_size", "target",
                                  expected.cast("long").alias("expected")), "targets")
    joined = sized.join(checked_broadcast(about), F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    # Documents of similar length (within a factor of 4) come in random order, so that
    # different offsets take different ones.
    joined = joined.withColumns({"length_class": F.floor(F.length(F.bin("size")) / 2),
                                 "shuffled": F.xxhash64("doc_id", "text_hash", F.lit(seed))})
    order = ["length_class", "shuffled", "doc_id", "text_hash"]
    summed = stored(prefix_sum(joined, order, "expected", "until", keys=["source"]), "expected")
    offsets = F.transform(F.sequence(F.lit(1), F.lit(OFFSETS)),
                          lambda i: F.pmod(F.xxhash64(F.col("source"), i, F.lit(seed)), F.lit(ONE)))
    tried = (summed.select("source", "target", "size", "until", "expected", F.explode(offsets).alias("offset"))
             .groupBy("source", "offset").agg(F.sum(_copies(F.col("offset")) * F.col("size")).alias("mixed"),
                                              F.first("target").alias("target")))
    chosen = tried.groupBy("source").agg(F.min(F.struct(F.abs(F.col("mixed") - F.col("target")), "offset")).alias("best"))
    offset = chosen.select(F.col("source").alias("of_source"), F.col("best.offset").alias("offset"))
    return (summed.join(checked_broadcast(offset), F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("copies", _copies(F.col("offset")))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))
