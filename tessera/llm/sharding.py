"""Shards of equal size by histogram sort.

Documents are ordered by a hash of their text, then by id, so equal texts lie
side by side. The shard borders in that order are found by counting: each
round sums the exact bytes below evenly spaced candidate borders, and only the
stretches that hold a wanted border are looked at more closely in the next.
Once all borders are close enough, whole documents are exchanged once and written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import stored

STEP_BITS = 8            # each round tells 256 stretches apart
SIGN = 1 << 63


def _prefix(column: str, bits: int) -> Column:
    """The leading bits of a long, in the order of its values."""
    return F.shiftrightunsigned(F.col(column).bitwiseXOR(F.lit(-SIGN)), 64 - bits)


def find_borders(rows: DataFrame, column: str, targets: list[int], slack: float) -> list[tuple[int, int, int]]:
    """For each target, a value of ``column``, the bytes of the rows below it, and 0
    if those come within ``slack`` of the target, or as close as the row there
    allows. Otherwise the target falls among rows that all have this value, and the
    last figure is their bytes."""
    found: dict[int, tuple[int, int, int]] = {}
    searched = {i: (0, 0) for i in range(len(targets))}  # leading bits of its stretch, bytes below
    for bits in range(STEP_BITS, 65, STEP_BITS):
        inside = rows
        if bits > STEP_BITS:
            stretches = sorted({prefix for prefix, _ in searched.values()})
            inside = rows.where(_prefix(column, bits - STEP_BITS).isin(stretches))
        sums = inside.groupBy(_prefix(column, bits).alias("stretch")).agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()  # at most 256 for each target
        sizes = {row["stretch"] % (1 << 64): row["bytes"] for row in sums}
        single = {row["stretch"] % (1 << 64) for row in sums if row["rows"] == 1}
        for i, (prefix, below) in list(searched.items()):
            stretch = prefix << STEP_BITS
            while below + sizes.get(stretch, 0) < targets[i]:
                below += sizes.get(stretch, 0)
                stretch += 1
            size = sizes.get(stretch, 0)
            searched[i] = (stretch, below)
            first = (stretch << (64 - bits)) - SIGN
            lower, upper = targets[i] - below, below + size - targets[i]
            if lower <= slack or stretch in single and lower <= upper:
                found[i] = (first, below, 0)
            elif upper <= slack or stretch in single:
                found[i] = (first + (1 << (64 - bits)), below + size, 0)
            elif bits == 64:
                found[i] = (first, below, size)
            if i in found:
                del searched[i]
        if not searched:
            break
    return [found[i] for i in range(len(targets))]


def _from(column: str, value: int) -> Column:
    """Whether a long is at least ``value``, which may be one beyond the largest."""
    return F.col(column) >= F.lit(value) if value < SIGN else F.lit(False)


def _facts() -> dict[str, Column]:
    """What places a document: its size, its text's checksum and hash, and its id."""
    text, doc_id = F.coalesce("text", F.lit("")), F.col("doc_id").cast("long")
    return {"size": (F.octet_length(text) + 1).cast("long"), "text_crc32": F.crc32(text.cast("binary")),
            "key": F.xxhash64(text), "id_key": F.coalesce(doc_id, F.lit(-SIGN))}


def write_shards(docs: DataFrame, path: str, shards: int = 16, tolerance: float = 0.002) -> DataFrame:
    """Writes all documents to ``path``, one folder ``shard=<n>`` for each shard, and
    returns the written rows.

    A document's own columns are in ``document``; beside it are its ``size`` (the
    text's bytes plus one, NULL: none), ``text_crc32`` and its ``place`` in the
    order of the shards. The shards' sizes differ from their mean by about
    ``tolerance`` of it, or by one document where that is larger. Equal texts
    share a shard unless a border has to fall among them; then they are divided
    by id. Rows equal in id and text stay together. The borders are found on
    sizes and hashes alone, then whole documents are exchanged once.
    """
    rows = stored(docs.select(*[c.alias(n) for n, c in _facts().items() if n != "text_crc32"]), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    targets, slack = [total * i // shards for i in range(1, shards)], tolerance * total / shards / 2
    shard = F.lit(0)
    for target, (key, below, size) in zip(targets, find_borders(rows, "key", targets, slack) if total else []):
        after = _from("key", key)
        if size:  # the border falls among equal texts: divide them by id
            (id_key, id_below, id_size), = find_borders(
                rows.where(F.col("key") == F.lit(key)), "id_key", [target - below], slack)
            nearer = id_key + (2 * (target - below - id_below) > id_size > 0)
            after = _from("key", key + 1) | ((F.col("key") == F.lit(key)) & _from("id_key", nearer))
        shard = shard + after.cast("int")
    placed = (docs.select(F.struct("*").alias("document"), *[c.alias(n) for n, c in _facts().items()])
              .withColumn("shard", shard).repartitionByRange("shard", "key", "id_key")
              .sortWithinPartitions("shard", "key", "id_key").withColumn("place", F.monotonically_increasing_id())
              .drop("key", "id_key"))
    placed.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def shard_places(written: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every document in written shards.
    ``slot`` numbers the rows of a shard from 0 without gaps."""
    placed = written.select(
        F.col("document.doc_id").cast("long").alias("doc_id"), "size", "text_crc32", "shard", "place",
        F.shiftright("place", 33).alias("part"))
    runs = placed.groupBy("part", "shard").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("part").alias("run_part"), F.col("shard").alias("run_shard"),
                       (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return (placed.join(F.broadcast(runs), (F.col("part") == F.col("run_part"))  # a few rows per partition
                        & (F.col("shard") == F.col("run_shard")))
            .select("doc_id", "size", "text_crc32", "shard", (F.col("place") + F.col("shift")).alias("slot")))
