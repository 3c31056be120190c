"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared in four 16-bit segments, seen as a ring. If two
differ in at most three bits, then from some segment on, every run of
consecutive segments stays within its share of that budget: no difference in
one segment, at most one bit in two, two in three and three in all four. So
pairs are looked up by one exact segment and its neighbour with at most one
bit changed, pruned by the third, and only then compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored

MAX_BITS = 3
SEGMENTS = 4


def fingerprint(text: str, words_per_shingle: int = 3) -> int:
    """The 64-bit SimHash of a text: a bit is set if it is set in over half of
    the shingles' XXH64 hashes. A text without words has fingerprint 0."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # ASCII letters and white space only
    if not words:
        return 0
    if len(words) <= words_per_shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in shingles), "<u8")
    counts = np.zeros(64, "int64")
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view("u1").reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype="int64")
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(texts: pa.Array, words_per_shingle: int) -> pa.Array:
    bits = [fingerprint(t, words_per_shingle) for t in texts.to_pylist()]
    return pa.array(np.array(bits, "uint64").view("int64"))


def document_fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every document."""
    def compute(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), _fingerprints(batch.column("text"), words_per_shingle)],
                ["doc_id", "fingerprint"])

    return (docs.selectExpr("cast(doc_id as bigint) as doc_id", "coalesce(text, '') as text")
            .mapInArrow(compute, "doc_id long, fingerprint long"))


def _rotated(bits: Column, segment: Column) -> Column:
    """The fingerprint turned so that ``segment`` is its lowest."""
    turn = segment * (64 // SEGMENTS)
    return F.when(segment == 0, bits).otherwise(
        F.call_function("shiftrightunsigned", bits, turn.cast("int"))
        .bitwiseOR(F.call_function("shiftleft", bits, (64 - turn).cast("int"))))


def near_links(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of the ``first_id`` of distinct fingerprints that differ
    in 1 to ``max_bits`` bits (at most 3, the budget the segments allow for)."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    low32, low48 = F.lit(0xFFFFFFFF), F.lit(0xFFFFFFFFFFFF)
    turned = (classes.withColumn("segment", F.explode(F.array(*map(F.lit, range(SEGMENTS)))))
              .select("first_id", "segment", _rotated(F.col("fingerprint"), F.col("segment")).alias("bits")))
    key = F.col("bits").bitwiseAND(low32)
    index = turned.select(key.alias("key"), F.col("segment").alias("at"), F.col("bits").alias("other"),
                          F.col("first_id").alias("b"))
    # Of two neighbours that differ in one bit, the one that has it set looks for the other.
    cleared = F.filter(F.array(F.lit(0), *(F.lit(1 << i) for i in range(16, 32))),
                       lambda bit: F.col("bits").bitwiseAND(bit) == bit)
    probe = (turned.withColumn("bit", F.explode(cleared))
             .select(key.bitwiseXOR(F.col("bit")).alias("probe_key"), "segment", "bits", "bit",
                     F.col("first_id").alias("a")))
    differ = F.col("bits").bitwiseXOR(F.col("other"))
    # Both sides hold many rows a fingerprint, which Spark's size estimate leaves out, so neither may be broadcast.
    return (probe.hint("merge").join(index, (F.col("probe_key") == F.col("key")) & (F.col("segment") == F.col("at"))
                       & ((F.col("bit") != 0) | (F.col("a") < F.col("b")))
                       & (F.bit_count(differ.bitwiseAND(low48)) <= 2)
                       & (F.bit_count(differ) <= max_bits))
            .where(F.col("a") != F.col("b")).select("a", "b").distinct())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node
    of undirected links ``a``, ``b``.

    Each round ties the larger neighbours of every node to its smallest one,
    then the smaller neighbours likewise, which halves the distances to the
    component's smallest node. Rounds are written to the shared folder. Links
    grow with the documents, so the joins sort and merge, never broadcast.
    """
    def content(pairs):  # equal for equal sets of pairs
        mixed = F.xxhash64("node", "to")
        return pairs.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed % 1_000_003)).first()

    pairs = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")), "links")
    before = content(pairs)
    while True:
        both = pairs.union(pairs.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        large = (both.hint("merge").join(least, "node").where(F.col("to") > F.col("node"))
                 .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.hint("merge").join(least, "node")
        pairs = stored(small.select(
            F.when(F.col("to") == F.col("least"), F.col("node")).otherwise(F.col("to")).alias("node"),
            F.col("least").alias("to")).distinct(), "links")
        after = content(pairs)
        if after != before:
            before = after
        else:
            return pairs.select("node", F.col("to").alias("component")).union(
                pairs.select("to", "to").distinct())


def _first_id(doc_id: Column, bits: Column) -> Column:
    """Stands for the documents with one fingerprint. Those with an id come
    before those without, and the fingerprint keeps equal ids apart."""
    return F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), bits.alias("fingerprint"))


def _grouped_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint``, its ``first_id`` and ``component``, the smallest ``first_id``
    of its near-duplicate group, for every distinct fingerprint."""
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    classes = stored(least.select(
        "fingerprint", _first_id(F.col("least_id"), F.col("fingerprint")).alias("first_id")), "classes")
    reached = smallest_reachable(near_links(classes, max_bits))
    return classes.hint("merge").join(reached, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "first_id").alias("component"))


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    document id reachable over links of at most ``max_bits`` differing bits.

    NULL and empty texts share fingerprint 0 and are linked like any others.
    Copies are joined through their fingerprint, never as pairs. A row without
    ``doc_id`` belongs to its group but names it only if all others lack one too.
    """
    prints = stored(document_fingerprints(docs, words_per_shingle), "fingerprints")
    groups = _grouped_fingerprints(prints, max_bits).select(
        F.col("fingerprint").alias("class_bits"), F.col("component.doc_id").alias("component_id"))
    # There is a group row for every distinct text, too many to broadcast.
    return (prints.hint("merge").join(stored(groups, "groups"), F.col("fingerprint") == F.col("class_bits"), "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_of_each_group(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-duplicates: of each group, one with the smallest
    id stays, or one without id if all lack it. Only near-duplicates go, so
    different texts under the same id stay."""
    @F.arrow_udf("long")
    def bits(texts: pa.Array) -> pa.Array:
        return _fingerprints(texts, words_per_shingle)

    rows = stored(docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("bigint").alias("doc_id"),
                              bits(F.coalesce("text", F.lit(""))).alias("fingerprint")), "fingerprints")
    kept = (_grouped_fingerprints(rows.select("doc_id", "fingerprint"), max_bits)
            .where(F.col("first_id") == F.col("component")).select(F.col("first_id").alias("kept_id")))
    # Copies under one id, or under none, are reduced to one row before they are dealt out.
    rows = rows.select("doc", _first_id(F.col("doc_id"), F.col("fingerprint")).alias("row_id")).dropDuplicates(["row_id"])
    # There is a kept id for almost every document, too many to broadcast.
    return rows.hint("merge").join(kept, F.col("row_id") == F.col("kept_id"), "left_semi").select("doc.*")
