"""Sources: CSV staging readers on hand-written files and declared-schema appends."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from warehouse_support import data_dir
from pyspark.sql import types as T

from tallyhouse.schemas import EXPORT_COLUMNS, FACT_TABLE_SCHEMA
from tallyhouse.sources.csv import read_text_staging, read_typed_staging
from tallyhouse.sources.tables import append_to_table, create_table
from tallyhouse.tables import read_table


def _write_export(path: str, records: list[list[str]]) -> None:
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(",".join(EXPORT_COLUMNS) + "\n")
        for fields in records:
            fh.write(",".join(fields) + "\n")


def _record(**fields: str) -> list[str]:
    return [fields.get(c, "") for c in EXPORT_COLUMNS]


def test_text_staging_keeps_null_empty_quotes_and_line_breaks(spark, tmp_path):
    # Made-up export records: an unquoted empty field, a quoted empty field, a doubled
    # quote and a quoted line break.
    path = str(tmp_path / "export-1.csv")
    _write_export(path, [
        _record(id="1", customer_first_name='""', product_description='"Soft, ""warm"" bed"'),
        _record(id="2", product_description='"line one\nline two"', store_name='"Store "'),
    ])
    rows = {r["id"]: r for r in read_text_staging(spark, path).collect()}
    assert len(rows) == 2
    assert rows["1"]["customer_first_name"] == "" and rows["1"]["customer_last_name"] is None
    assert rows["1"]["product_description"] == 'Soft, "warm" bed'
    assert rows["2"]["product_description"] == "line one\nline two"
    assert rows["2"]["store_name"] == "Store "


def test_typed_staging_types_numbers_and_fails_on_rounding(spark, tmp_path):
    good = str(tmp_path / "good.csv")
    _write_export(good, [_record(id="7", product_price="12.50", product_weight="1.125", sale_quantity="")])
    row = read_typed_staging(spark, good).collect()[0]
    assert row["id"] == 7 and row["product_price"] == Decimal("12.50")
    assert row["product_weight"] == Decimal("1.125") and row["sale_quantity"] is None
    # A made-up price with three decimals does not fit decimal(10,2).
    bad = str(tmp_path / "bad.csv")
    _write_export(bad, [_record(id="8", product_price="1.999")])
    with pytest.raises(Exception):
        read_typed_staging(spark, bad).collect()


def test_append_twice_doubles_and_casts_by_name(spark, tmp_path):
    path = str(tmp_path / "fact")
    create_table(spark, path, FACT_TABLE_SCHEMA)
    fact = read_table(spark, data_dir("odd"), "star_fact_sale")
    reordered = fact.select(*reversed(fact.columns))
    append_to_table(spark, reordered, path, FACT_TABLE_SCHEMA)
    append_to_table(spark, fact, path, FACT_TABLE_SCHEMA)
    stored = spark.read.parquet(path)
    assert [(f.name, f.dataType) for f in stored.schema.fields] == [
        (f.name, f.dataType) for f in FACT_TABLE_SCHEMA.fields
    ]
    once = fact.select([fact[f.name].cast(f.dataType) for f in FACT_TABLE_SCHEMA.fields])
    assert stored.exceptAll(once.unionByName(once)).count() == 0
    assert stored.count() == 2 * fact.count()


def test_append_refuses_a_table_with_another_schema(spark, tmp_path):
    path = str(tmp_path / "other")
    create_table(spark, path, T.StructType([T.StructField("x", T.IntegerType())]))
    fact = read_table(spark, data_dir("sf0.001"), "star_fact_sale")
    with pytest.raises(ValueError):
        append_to_table(spark, fact, path, FACT_TABLE_SCHEMA)
    assert os.path.isdir(path)
