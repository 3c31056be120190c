"""Keeps the stored star schema up to date while order records arrive late.

The first load stores each fact without the rows whose parent is missing and
sets those aside, with the relation and the key that found no parent. When
later order records arrive, only the rows set aside and the rows of orders
that changed are looked at: rows whose parent has come are added to their
fact, and rows that lost theirs are set aside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import parent_keys
from tessera.operators.quality import Relation
from tessera.plans.marketplace import DIMENSIONS, FACTS, RELATIONS, build_star, fact_orders
from tessera.session import prepare
from tessera.sources.readers import read_raw
from tessera.sources.sinks import TableStore, materialize, replace_table, source_tag

VERSION = "record_version"


def mark_orphans(df: DataFrame, relations: Sequence[Relation], parents: dict[str, DataFrame]) -> DataFrame:
    """Adds ``missing``: the first of ``relations`` whose parent a row lacks, with the
    key it looked for; NULL for rows that have all parents. NULL keys lack none."""
    missing, marks = [], []
    for i, r in enumerate(relations):
        keys = parent_keys(parents[r.parent], r.parent_column).withColumnRenamed("_pk", f"_pk{i}")
        df = df.join(keys, F.col(r.child_column) == F.col(f"_pk{i}"), "left")
        lacks = F.col(r.child_column).isNotNull() & F.col(f"_pk{i}").isNull()
        missing.append(F.when(lacks, F.struct(F.lit(r.child_column).alias("relation"), F.col(r.child_column).alias("key"))))
        marks.append(f"_pk{i}")
    return df.withColumn("missing", F.coalesce(*missing)).drop(*marks)


def _marked(fact: str, rows: DataFrame, parents: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The rows of a fact that have all parents, and the others with what they lack."""
    marked = materialize(mark_orphans(rows, [r for r in RELATIONS if r.child == fact], parents))
    return marked.filter(F.col("missing").isNull()).drop("missing"), marked.filter(F.col("missing").isNotNull())


def load_star(store: TableStore, star: dict[str, DataFrame]) -> dict[str, int]:
    """Stores all tables, each fact apart from its rows without a parent
    (``aside_<fact>``); returns the rows kept per fact."""
    tables = {name: replace_table(store, name, star[name]) for name in DIMENSIONS}
    records = star["fact_orders"].withColumn(VERSION, F.lit(0).cast("bigint"))
    store.write("order_records", records.limit(0))  # starts the records afresh
    store.merge("order_records", records, ["order_id"], [F.col(VERSION)])
    for fact in FACTS:
        kept, aside = _marked(fact, star[fact], tables)
        tables[fact] = replace_table(store, fact, kept)
        replace_table(store, f"aside_{fact}", aside)
    return {fact: tables[fact].count() for fact in FACTS}


def apply_order_records(store: TableStore, updates: DataFrame) -> dict[str, int]:
    """Merges later records (those of ``fact_orders`` with a ``record_version``) into the
    stored star; returns the rows restored per fact. Applying them again changes nothing."""
    before, were_aside = store.read("fact_orders").select("order_id"), store.read("aside_fact_orders").select("order_id")
    records = store.merge("order_records", updates, ["order_id"], [F.col(VERSION)])
    tables = {name: store.read(name) for name in DIMENSIONS}
    kept, aside = _marked("fact_orders", records.drop(VERSION), tables)
    gone = materialize(before.join(aside.select("order_id"), "order_id", "left_semi").distinct())
    restored = {"fact_orders": were_aside.join(kept.select("order_id"), "order_id", "left_semi").count()}
    tables["fact_orders"] = replace_table(store, "fact_orders", kept)
    replace_table(store, "aside_fact_orders", aside)
    lost_any = not gone.isEmpty()
    for fact in FACTS[1:]:
        back, still = _marked(fact, store.read(f"aside_{fact}").drop("missing"), tables)
        if lost_any:  # else the fact's own rows keep their parents and aren't read
            rows = store.read(fact)
            still = still.unionByName(_marked(fact, rows.join(gone, "order_id", "left_semi"), tables)[1].select(still.columns))
            replace_table(store, fact, rows.join(gone, "order_id", "left_anti").select(rows.columns))
        restored[fact] = back.count()
        if restored[fact]:
            store.add(fact, back)
        replace_table(store, f"aside_{fact}", still)
    return restored


def run_marketplace_star_update(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loads the star, applies the later order records, and reports per fact the rows
    before and after, those restored, and those still without a parent. A run that
    stopped part-way is started again from the load."""
    prepare(spark)
    store = TableStore(spark, namespace=f"star/{source_tag(raw_dir)}")
    kept = load_star(store, build_star(spark, raw_dir))
    restored = apply_order_records(store, fact_orders(read_raw(spark, raw_dir, "order_updates"), F.col(VERSION)))
    rows = [(fact, kept[fact], store.read(fact).count(), restored[fact], store.read(f"aside_{fact}").count()) for fact in FACTS]
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_after bigint, restored bigint, set_aside bigint")
