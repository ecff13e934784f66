"""Snowflake tables against DuckDB statements and hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from warehouse_support import assert_matches_sql, data_dir, rows_of_spark

from tallyhouse.plans import snowflake as sn
from tallyhouse.schemas import text_staging_schema

CASES = [
    (sn.snow_dim_country_job, sn.SNOW_DIM_COUNTRY_SQL),
    (sn.snow_dim_city_job, sn.SNOW_DIM_CITY_SQL),
    (sn.snow_dim_pet_category_job, sn.SNOW_DIM_PET_CATEGORY_SQL),
    (sn.snow_dim_product_category_job, sn.SNOW_DIM_PRODUCT_CATEGORY_SQL),
    (sn.snow_dim_brand_job, sn.SNOW_DIM_BRAND_SQL),
    (sn.snow_dim_supplier_job, sn.SNOW_DIM_SUPPLIER_SQL),
    (sn.snow_dim_pet_job, sn.SNOW_DIM_PET_SQL),
    (sn.snow_dim_date_job, sn.SNOW_DIM_DATE_SQL),
    (sn.snow_dim_customer_job, sn.SNOW_DIM_CUSTOMER_SQL),
    (sn.snow_dim_seller_job, sn.SNOW_DIM_SELLER_SQL),
    (sn.snow_dim_product_job, sn.SNOW_DIM_PRODUCT_SQL),
    (sn.snow_dim_store_job, sn.SNOW_DIM_STORE_SQL),
    (sn.snow_fact_sales_job, sn.SNOW_FACT_SALES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder_name, job, sql):
    folder = data_dir(folder_name)
    assert_matches_sql(job(spark, folder), folder, sql)


def _raw(spark, rows):
    """Text staging from made-up export records (only the given fields are set)."""
    names = text_staging_schema().fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], text_staging_schema())


def test_countries_keep_space_and_drop_blank(spark):
    raw = _raw(spark, [{"customer_country": None}, {"customer_country": ""}, {"customer_country": " "},
                       {"seller_country": "Russia"}, {"store_country": "russia"}])
    assert sorted(r[1] for r in rows_of_spark(sn.snow_dim_country(raw))) == [" ", "Russia", "russia"]


def test_city_takes_smallest_state(spark):
    raw = _raw(spark, [
        {"store_city": "X", "store_country": "C", "store_state": None},
        {"store_city": "X", "store_country": "C", "store_state": "TX"},
        {"store_city": "X", "store_country": "C", "store_state": "CA"},
    ])
    country = sn.snow_dim_country(raw)
    assert [(r["city_name"], r["state"]) for r in sn.snow_dim_city(raw, country).collect()] == [("X", "CA")]


def test_pet_with_null_breed_gives_customer_no_pet(spark):
    raw = _raw(spark, [{"id": "1", "sale_customer_id": "7", "customer_pet_name": "Rex",
                        "customer_pet_type": "dog", "customer_pet_breed": None, "pet_category": "Dogs"}])
    cat = sn.snow_dim_pet_category(raw)
    pet = sn.snow_dim_pet(raw, cat)
    assert pet.count() == 1
    customer = sn.snow_dim_customer(raw, sn.snow_dim_country(raw), cat, pet).collect()[0]
    assert customer["customer_id"] == 7 and customer["pet_id"] is None


def test_dates_collapse_with_sunday_zero(spark):
    raw = _raw(spark, [{"sale_date": "3/7/2021"}, {"sale_date": "03/07/2021"}])
    rows = rows_of_spark(sn.snow_dim_date(raw))
    assert rows == [(1, dt.date(2021, 3, 7), 7, 3, 2021, 1, 0)]


def test_bad_date_fails(spark):
    raw = _raw(spark, [{"sale_date": "2/30/2021"}])
    with pytest.raises(Exception):
        sn.snow_dim_date(raw)


def test_weight_rounds_half_up(spark):
    raw = _raw(spark, [{"id": "1", "sale_product_id": "5", "product_weight": "1.125"}])
    empty = spark.createDataFrame([], "category_id int, category_name string")
    brand = spark.createDataFrame([], "brand_id int, brand_name string")
    supplier = spark.createDataFrame([], "supplier_id int, name string")
    row = sn.snow_dim_product(raw, empty, brand, supplier).collect()[0]
    assert str(row["weight"]) == "1.13"


DISTRIBUTED = [CASES[0], CASES[1], CASES[6], CASES[11], CASES[12]]


@pytest.mark.parametrize("job,sql", DISTRIBUTED, ids=[c[0].__name__ for c in DISTRIBUTED])
def test_distributed_path_matches_duckdb(spark, job, sql):
    folder = data_dir("sf0.01")
    assert_matches_sql(job(spark, folder), folder, sql)


def test_constraints_hold_on_built_snowflake(spark):
    report = sn.snowflake_constraints_job(spark, data_dir("sf0.01"))
    rows = report.collect()
    assert len(rows) > 40 and all(r["violations"] == 0 for r in rows)


def test_constraint_report_finds_dangling_reference(spark):
    tables = {}
    tables["dim_country"] = spark.createDataFrame([(1, "A")], "country_id int, country_name string")
    tables["dim_city"] = spark.createDataFrame([(1, "C", None, 2), (1, "D", None, 1)],
                                               "city_id int, city_name string, state string, country_id int")
    rules = {(r["table_name"], r["rule"]): r["violations"]
             for r in sn.snowflake_constraint_report(tables, ["dim_country", "dim_city"]).collect()}
    assert rules[("dim_city", "primary_key(city_id)")] == 2
    assert rules[("dim_city", "references(country_id->dim_country)")] == 1


def test_failed_build_leaves_earlier_tables(spark, tmp_path):
    sale = {"id": "1", "sale_customer_id": "1", "sale_seller_id": "1", "sale_product_id": "1", "sale_date": "3/7/2022",
            "sale_quantity": "2", "sale_total_price": "5.00", "product_price": "2.50"}
    out = str(tmp_path / "out")
    _raw(spark, [sale]).write.csv(str(tmp_path / "good"), header=True)
    assert dict(rows_of_spark(sn.build_snowflake(spark, str(tmp_path / "good"), out)))["fact_sales"] == 1
    # The second record loses to the first in every dimension; its price is still judged.
    for n, bad in enumerate([{"product_price": "abc"}, {"product_release_date": "2/30/2021"}, {"sale_quantity": None}]):
        _raw(spark, [sale, {**sale, "id": "2", **bad}]).write.csv(str(tmp_path / f"bad{n}"), header=True)
        with pytest.raises(Exception, match="does not fit|not a month|constraints"):
            sn.build_snowflake(spark, str(tmp_path / f"bad{n}"), out)
        assert spark.read.parquet(f"{out}/fact_sales").count() == 1


def test_sales_are_ordered_by_whole_records_but_carry_only_what_decides(spark):
    """Made-up sales: two of one customer differ in their last columns only, the others in the first."""
    sale = {"sale_customer_id": "1", "sale_seller_id": "1", "sale_product_id": "1", "sale_date": "1/2/2021",
            "sale_total_price": "1", "product_description": "long text"}
    raw = _raw(spark, [
        sale | {"id": "7", "customer_first_name": "Bo", "supplier_city": None, "sale_quantity": "5"},
        sale | {"id": "7", "customer_first_name": "Bo", "supplier_city": "Oslo", "sale_quantity": "5",
                "sale_total_price": "1", "supplier_country": "Norway", "store_name": "S"},
        sale | {"id": "7", "customer_first_name": "Bo", "supplier_city": "Bergen", "sale_quantity": "5"},
        sale | {"id": "7", "customer_first_name": "Al", "supplier_city": "Rome", "sale_quantity": "6"},
        sale | {"id": None, "customer_first_name": "Al", "supplier_city": "Rome", "sale_quantity": "8"},
        sale | {"id": "10", "customer_first_name": "Al", "supplier_city": "Rome", "sale_quantity": "7"},
        sale | {"id": "10", "customer_first_name": "Al", "supplier_city": "Rome", "sale_quantity": "7"},
    ])
    country = sn.snow_dim_country(raw)
    fact = sn.snow_fact_sales(raw, sn.snow_dim_date(raw), sn.snow_dim_store(raw, sn.snow_dim_city(raw, country), country))
    found = sorted((r["sale_id"], r["quantity"], r["store_id"]) for r in fact.collect())
    assert found == [(1, 6, None), (2, 5, 1), (3, 5, None), (4, 5, None), (5, 7, None), (6, 7, None), (7, 8, None)]

    kept = sn._without_idle_columns(raw, raw.columns, sn.FACT_SOURCES).collect()
    texts = sorted((r["id"] or "", r["customer_first_name"], r["product_description"] or "") for r in kept)
    assert texts == [("", "Al", ""), ("10", "Al", ""), ("10", "Al", ""), ("7", "Al", ""), *[("7", "Bo", "long text")] * 3]
