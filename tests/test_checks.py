"""Integrity checks against DuckDB statements and hand-built violations."""

from __future__ import annotations

import pytest
from warehouse_support import assert_matches_sql, data_dir, rows_of_spark

from tallyhouse.plans import checks

CASES = [
    (checks.check_primary_keys_job, checks.CHECK_PRIMARY_KEYS_SQL),
    (checks.check_unique_job, checks.CHECK_UNIQUE_SQL),
    (checks.check_not_null_job, checks.CHECK_NOT_NULL_SQL),
    (checks.check_foreign_keys_job, checks.CHECK_FOREIGN_KEYS_SQL),
    (checks.check_domains_job, checks.CHECK_DOMAINS_SQL),
    (checks.check_row_counts_job, checks.CHECK_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder_name, job, sql):
    folder = data_dir(folder_name)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_primary_key_counts_nulls_and_every_repeat(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (2,), (None,), (3,)], "k int")
    assert rows_of_spark(checks.primary_key_violations(df, ["k"])) == [(4,)]


def test_foreign_keys_allow_null(spark):
    child = spark.createDataFrame([(1,), (None,), (7,), (7,)], "p int")
    parent = spark.createDataFrame([(1,)], "p int")
    assert rows_of_spark(checks.foreign_key_violations(child, "p", parent, "p")) == [(2,)]


def test_domains_flag_rounding_width_and_bad_numbers(spark):
    from tallyhouse.schemas import text_staging_schema

    names = text_staging_schema().fieldNames()
    # Made-up export records for the test.
    rows = [
        {"id": "1", "product_price": "1.234", "customer_first_name": "x" * 101, "customer_age": "1.5"},
        {"id": "042", "product_price": "12345678.99", "customer_first_name": "", "customer_age": ""},
        {"id": "99999999999", "product_price": "123456789.00", "customer_age": " 7 "},
    ]
    df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], text_staging_schema())
    got = {r["column_name"]: r["violations"] for r in checks.check_domains(df).collect()}
    assert got["id"] == 1 and got["product_price"] == 2
    assert got["customer_first_name"] == 1 and got["customer_age"] == 1


def test_enforce_raises_on_violations(spark):
    report = spark.createDataFrame([("t", 0), ("u", 2)], "table_name string, violations bigint")
    with pytest.raises(checks.IntegrityError):
        checks.enforce(report, "keys")


def test_key_and_null_violations_in_one_pass(spark):
    df = spark.createDataFrame(
        [(1, "a", None), (1, None, 5), (None, "c", 6), (2, "d", 7)], "k int, name string, qty int"
    )
    got = {r["rule"]: r["violations"] for r in checks.key_and_null_violations(df, "t", "k", ["name", "qty"]).collect()}
    assert got == {"primary_key(k)": 3, "not_null(name)": 1, "not_null(qty)": 1}
