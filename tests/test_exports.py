"""Raw CSV exports against Python's csv module."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from tessera.plans import exports
from tessera.sources.readers import read_raw
from tests.conftest import table_folders


def _parsed(name: str, lines: list[str]) -> list[list[str]]:
    backslash = name.startswith(exports.BACKSLASH_FILES)
    text = "".join(f"{line}\n" for line in lines)
    rows = csv.reader(io.StringIO(text, newline=""), doublequote=not backslash, escapechar="\\" if backslash else None)
    return [row for row in rows if row]


def _lines(spark, files: dict[str, str]):
    rows = [(name, i, line) for name, text in files.items() for i, line in enumerate(text.split("\n"), 1)]
    return spark.createDataFrame(rows, exports.EXPORT_LINES).repartition(3)


@pytest.mark.parametrize("block_lines", [2, 10_000])
def test_records_equal_the_csv_module(spark, sf0001, monkeypatch, block_lines):
    monkeypatch.setattr(exports, "BLOCK_LINES", block_lines)
    # Made-up files: quoted commas, quotes and line breaks, empty lines, an empty last field.
    odd = _lines(spark, {"marketplace/orders_1.csv": 'a,b\n\n1,"x, ""y""\n\n\nz"\n,\n"",""\n1,2,3',
                         "rentals/reviews_1.csv": 'a,b\n1,"say \\"hi\\",\n\\\\"\n2,"\n"'})
    lines = odd.unionByName(read_raw(spark, sf0001, "raw_exports", exports.EXPORT_LINES))
    files: dict[str, list[str]] = {}
    for row in lines.orderBy("file_name", "line_no").collect():
        files.setdefault(row["file_name"], []).append(row["line"])
    found: dict[str, list[list[str]]] = {}
    for row in exports.csv_records(lines).where(F.col("fields").isNotNull()).orderBy("file_name", "line_no").collect():
        found.setdefault(row["file_name"], []).append(row["fields"])
    assert found == {name: _parsed(name, text) for name, text in files.items()}


def test_load_reports_every_file(spark, data_root):
    for folder in table_folders(data_root):
        files: dict[str, list[str]] = {}
        for row in read_raw(spark, folder, "raw_exports", exports.EXPORT_LINES).orderBy("file_name", "line_no").collect():
            files.setdefault(row["file_name"], []).append(row["line"] or "")
        want = set()
        for name, lines in files.items():
            header, *rows = _parsed(name, lines)
            fits = sum(len(r) == len(header) for r in rows)
            want.add((name, fits, len(rows) - fits))
        assert set(map(tuple, exports.run_load_raw_exports(spark, folder).collect())) == want


def test_shop_columns_are_matched_by_name(spark):
    names = ["Product", "Order ID", "Quantity Ordered", "Price Each", "Order Date", "Purchase Address"]
    good = {"retail/export_1.csv": ",".join(names) + "\nPhone,7,1,9.00,x,y"}
    records = lambda files: exports.with_headers(exports.csv_records(_lines(spark, files)))
    row = exports.export_table(records(good), "retail/export").first()
    assert (row["order_id"], row["product"], row["src_row"]) == ("7", "Phone", 2)
    bad = {"retail/export_2.csv": good["retail/export_1.csv"].replace("Order ID", "Order")}
    with pytest.raises(ValueError, match="Order ID"):
        exports.export_table(records(good | bad), "retail/export")
