"""Sinks: stored tables in the shared folder, views, and text extracts.

A stored table is a list of parts, each a folder of Parquet files. Every change
writes new parts first and then one numbered record that lists the parts of
the whole table. Readers take the newest record, so a job that stops part-way
leaves the table as it was, and a rerun shows no partial or doubled rows. A
record's number can be taken once: of two jobs that change a table at the same
time, one fails instead of undoing the other's work.

* Replacing a table lists one new part.
* Adding rows lists a new part beside the earlier ones, which are not read.
* Merging rows by key works on a table that is divided into hash buckets: only
  the buckets that hold a key of the new rows are written again.

Old parts are never deleted by a job; retention is an operator's choice.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tessera.functions.text import sanitize_text
from tessera.operators.aggregates import newest_per_key
from tessera.session import storage_root
from tessera.sources.files import create_text, file_sizes, read_text

BUCKET_ROWS = 2_000_000   # rows in a bucket of a new table


def source_tag(source: str) -> str:
    """A short name for a source folder, for results that belong to it alone."""
    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]


@dataclass(frozen=True)
class Part:
    """Rows of a table that were written together: where they are, which source and
    which piece of it they come from, and their hash bucket."""
    path: str
    source: str = ""
    piece: str = ""
    bucket: int | None = None


@dataclass(frozen=True)
class Record:
    """The state of a table: its columns, parts, and number of hash buckets, if it has any."""
    number: int
    schema: str | None = None
    parts: tuple[Part, ...] = ()
    buckets: int = 0


class TableStore:
    """Named Parquet tables under one root folder, each a list of parts."""

    def __init__(self, spark: SparkSession, root: str | None = None, namespace: str = "stored"):
        self.spark = spark
        self.root = f"{(root or storage_root(spark)).rstrip('/')}/{namespace}"

    def _log(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def record(self, name: str) -> Record:
        """The newest complete record of ``name``; number 0 and no parts for an unknown table."""
        sizes = file_sizes(self.spark, self._log(name))
        if unknown := [file for file in sizes if not file.removesuffix(".json").isdigit()]:
            raise ValueError(f"{self._log(name)} holds {unknown[0]}, which is no record of a table")
        newest = max(sizes, default=None)
        for file in sorted(sizes, reverse=True):
            if sizes[file]:  # else its writer stopped before it was complete
                found = json.loads(read_text(self.spark, f"{self._log(name)}/{file}"))
                found["parts"] = tuple(Part(**part) for part in found["parts"])
                return replace(Record(**found), number=int(newest.removesuffix(".json")))
        return Record(int(newest.removesuffix(".json")) if newest else 0)

    def commit(self, name: str, before: Record, parts: Sequence[Part], schema: StructType | None, buckets: int = 0) -> None:
        """Makes fully written ``parts`` the table ``name``. Raises FileExistsError if
        the table was changed since ``before`` was read."""
        record = Record(before.number + 1, schema.json() if schema else None, tuple(parts), buckets)
        create_text(self.spark, f"{self._log(name)}/{record.number:012d}.json", json.dumps(asdict(record)))

    def new_path(self, name: str) -> str:
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None, source: str = "") -> str:
        """Replaces table ``name`` by ``df``, which may be made from the table's present rows."""
        before, path = self.record(name), self.new_path(name)
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(path)
        self.commit(name, before, [Part(path, source)], df.schema)
        return path

    def add(self, name: str, df: DataFrame, source: str = "", piece: str | None = None, fresh: bool = False) -> str:
        """Adds ``df`` to table ``name``; earlier parts are neither read nor written.

        A ``piece`` of a ``source`` is held once: adding it again replaces it.
        Without a piece, every call adds new rows. The first piece of a ``fresh``
        load replaces all that the table holds of its source. Jobs that add at
        the same time all succeed.
        """
        path, piece = self.new_path(name), piece or uuid.uuid4().hex
        df.write.parquet(path)
        same = lambda part: part.source == source and (fresh or part.piece == piece)
        while True:
            before = self.record(name)
            if before.schema and StructType.fromJson(json.loads(before.schema)).names != df.columns:
                raise ValueError(f"table {name!r} has other columns than {df.columns}")
            kept = [part for part in before.parts if not same(part)]
            try:
                self.commit(name, before, [*kept, Part(path, source, piece)], df.schema)
                return path
            except FileExistsError:
                continue  # another job changed the table; what it wrote stays

    def add_pieces(self, name: str, df: DataFrame, piece: str, source: str = "") -> None:
        """Adds ``df`` to table ``name`` as one part for each value of the text column
        ``piece``, which isn't stored itself. Pieces that the table holds are replaced."""
        path, schema = self.new_path(name), df.drop(piece).schema
        df.withColumnRenamed(piece, "piece").write.partitionBy("piece").parquet(path)
        before = self.record(name)
        found = [folder.removeprefix("piece=") for folder in file_sizes(self.spark, path) if "=" in folder]
        kept = [part for part in before.parts if part.source != source or part.piece not in found]
        self.commit(name, before, [*kept, *(Part(f"{path}/piece={p}", source, p) for p in sorted(found))], schema)

    def pieces(self, name: str, source: str = "") -> set[str]:
        """The pieces of ``source`` that table ``name`` holds."""
        return {part.piece for part in self.record(name).parts if part.source == source}

    def merge(self, name: str, rows: DataFrame, keys: Sequence[str], order: Sequence[Column],
              buckets: int | None = None) -> DataFrame:
        """Upserts ``rows`` into table ``name``: per key the row that is largest by
        ``order`` stays. Returns the whole table.

        Only hash buckets that hold a key of ``rows`` are written again. Their
        number is fixed when the table is made, by default so that each has
        about BUCKET_ROWS rows. Merging the same rows again changes nothing.
        """
        before = self.record(name)
        new = materialize(newest_per_key(rows, keys, order))
        buckets = before.buckets or buckets or max(16, 1 << (new.count() // BUCKET_ROWS).bit_length())
        bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
        touched = {row[0] for row in new.select(bucket).distinct().collect()}  # at most one row per bucket
        if before.parts and not before.buckets:
            touched = set(range(buckets))  # the table was stored in one piece
        again = [part for part in before.parts if part.bucket is None or part.bucket in touched]
        if touched:
            schema, path = new.schema, self.new_path(name)
            if again:
                new = newest_per_key(self._rows(again, schema).unionByName(new), keys, order).select(*schema.names)
            new.repartition(bucket).withColumn("hash_bucket", bucket).write.partitionBy("hash_bucket").parquet(path)
            parts = [part for part in before.parts if part not in again]
            parts += [Part(f"{path}/hash_bucket={b}", bucket=b) for b in sorted(touched)
                      if file_sizes(self.spark, f"{path}/hash_bucket={b}")]
            self.commit(name, before, parts, schema, buckets)
        return self.read(name, new.schema)

    def latest_path(self, name: str) -> str | None:
        """Where the newest part of ``name`` is, or None."""
        parts = self.record(name).parts
        return parts[-1].path if parts else None

    def _rows(self, parts: Sequence[Part], schema: StructType | None) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[part.path for part in parts])

    def read(self, name: str, schema: StructType | None = None, source: str | None = None) -> DataFrame:
        """The rows of table ``name``, or only those that come from ``source``."""
        record = self.record(name)
        if record.number == 0:
            raise FileNotFoundError(f"table {name!r} has no committed version")
        parts = [part for part in record.parts if source in (None, part.source)]
        return self._rows(parts, schema or StructType.fromJson(json.loads(record.schema)))

    def exists(self, name: str) -> bool:
        return bool(self.record(name).schema)


def replace_table(store: TableStore, name: str, df: DataFrame, partition_by: list[str] | None = None,
                  source: str = "") -> DataFrame:
    """Writes ``df`` as the whole of table ``name`` and returns the written rows."""
    path = store.write(name, df, partition_by, source)
    return store.spark.read.schema(df.schema).parquet(path)


def write_lines(lines: DataFrame, folder: str) -> None:
    """Writes text files held as a table of ``file_name, line_no, line``: each file's
    lines in order, ended by line feeds, under ``<folder>/file_name=<name>``."""
    (lines.select("file_name", "line_no", F.coalesce("line", F.lit("")).alias("line"))
     .repartition("file_name").sortWithinPartitions("file_name", "line_no").select("file_name", "line")
     .write.partitionBy("file_name").option("lineSep", "\n").text(folder))


def insert_typed(store: TableStore, name: str, df: DataFrame, schema: StructType, source: str = "",
                 piece: str | None = None, piece_column: str | None = None) -> DataFrame:
    """Adds a query result to a declared table, cast to the declared columns; only
    the new rows are written. Returns the whole table.

    All rows are one ``piece``, or each names its own in ``piece_column``; see
    :meth:`TableStore.add` and :meth:`TableStore.add_pieces`.
    """
    if piece_column:
        store.add_pieces(name, df.to(StructType([*schema.fields, df.schema[piece_column]])), piece_column, source)
    else:
        store.add(name, df.to(schema), source, piece)
    return store.read(name, schema)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Names a query for later SQL in the same session."""
    df.createOrReplaceTempView(name)
    return df


def snapshot(df: DataFrame, name: str) -> DataFrame:
    """Keeps a result for reuse in the session under ``name``, unless the name exists.

    The rows are computed once and stored with a reliable checkpoint in the
    shared checkpoint folder, so later queries read them back instead of
    recomputing, and a lost executor does not lose them.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        return spark.table(name)
    kept = materialize(df)
    kept.createOrReplaceTempView(name)
    return kept


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once and keeps it as a reliable checkpoint in the shared
    folder, cutting its lineage: later uses read the stored rows instead of
    recomputing them, and a lost executor does not lose them."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{storage_root(spark)}/rdd")
    return df.checkpoint(eager=True)


def as_text_extract(df: DataFrame) -> DataFrame:
    """Renders every column as text for a tab-separated extract.

    Text columns: NULL becomes '', each tab, CR and LF becomes one space and
    each double quote a single quote, so no field needs quoting. Other
    columns: NULL is written as ``NULL``; dates as YYYY-MM-DD, decimals with
    their fixed scale, doubles in a form that reads back to the same value.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            cols.append(sanitize_text(c).alias(f.name))
        else:
            cols.append(F.coalesce(c.cast("string"), F.lit("NULL")).alias(f.name))
    return df.select(cols)


def export_tsv(df: DataFrame, path: str) -> None:
    """Writes text columns as UTF-8 TSV: header line, CRLF line ends, no quoting.

    Every field must already be free of tabs, line breaks and quotes (see
    :func:`as_text_extract`), so each line splits into exactly the column count.
    Each part file carries its own header line.
    """
    (df.write.mode("errorifexists")
     .option("sep", "\t").option("lineSep", "\r\n").option("header", True)
     .option("quote", "").option("escape", "").option("quoteAll", False)
     .option("escapeQuotes", False)
     .option("emptyValue", "").option("nullValue", "NULL")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8")
     .csv(path))


def write_extract(store: TableStore, name: str, df: DataFrame) -> tuple[str, DataFrame]:
    """Writes a TSV extract as the whole of ``name``; returns its path and rows."""
    text, before, path = as_text_extract(df), store.record(name), store.new_path(name)
    export_tsv(text, path)
    store.commit(name, before, [Part(path)], None)
    return path, text
