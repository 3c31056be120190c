"""Raw-table profiles, call-centre subtotals and payroll mapping against plain Python."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq

from tessera.plans import profiling


def test_profile_counts_equal_a_direct_count(spark, sf0001):
    got = {(r["table_name"], r["column_name"]): (r["data_type"], r["row_count"], r["non_null"])
           for r in profiling.run_profile_raw_tables(spark, sf0001).collect()}
    for table in profiling.RAW_TABLE_NAMES:
        data = pq.read_table(f"{sf0001}/{table}.parquet")
        for name in data.column_names:
            col = data.column(name)
            _, rows, non_null = got[(table, name)]
            assert rows == data.num_rows
            assert non_null == data.num_rows - col.null_count, (table, name)
    assert got[("listing_calendar", "listing_id")][0] == "bigint"
    assert got[("listing_calendar", "minimum_nights")][0] == "int"
    assert got[("listings", "price")][0] == "string"


def _calls(spark):
    rows = [
        (1, "R1", "T1", "ann", "billing", True, True, 60.0, 5),
        (2, "R1", "T1", "ann", "billing", False, False, 0.0, None),
        (3, "R1", "T2", "bob", "tech", True, False, 120.0, 2),
        (4, "R2", "T3", "cy", "tech", True, True, 30.0, 4),
        (5, "R2", None, "dee", "tech", True, True, 30.0, 4),
    ]
    return spark.createDataFrame(rows, "call_id int, region string, team string, agent string, topic string, "
                                       "answered boolean, resolved boolean, talk_seconds double, satisfaction int")
