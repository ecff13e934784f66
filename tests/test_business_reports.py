"""Business reports against DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from warehouse_support import assert_matches_sql, data_dir

from tallyhouse.plans import baskets, cohorts, customers, names, reconciliation, seasonality
from tallyhouse.schemas import EXPORT_COLUMNS


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (baskets.products_bought_together_job, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (customers.customer_segments_job, customers.CUSTOMER_SEGMENTS_SQL),
    (customers.customer_history_job, customers.CUSTOMER_HISTORY_SQL),
    (cohorts.customer_cohorts_job, cohorts.CUSTOMER_COHORTS_SQL),
    (names.name_cleanup_job, names.NAME_CLEANUP_SQL),
])
def test_customer_reports(spark, folder_name, job, sql):
    folder = data_dir(folder_name)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_segment_scores_share_ties(spark):
    sales = [(1, 20240101, 10), (2, 20240101, 20), (3, None, 20), (4, 20240102, 40), (5, 20240103, 50)]
    fact = spark.createDataFrame(sales, "customer_id long, date_id long, total_price int")
    rows = customers.customer_segments(fact, fact.select("customer_id")).orderBy("customer_id").collect()
    assert [r["spend_score"] for r in rows] == [1, 2, 2, 4, 5]
    assert [r["segment"] for r in rows] == ["211", "212", "112", "414", "515"]


def test_attributes_that_return_begin_a_new_version(spark):
    names = [source for source, _ in customers.CUSTOMER_COLUMNS]
    # Made-up sales of one customer, given out of order: country A, then B, then A again.
    sales = [(3, "3/9/2024", "A"), (1, "3/1/2024", "A"), (2, "3/5/2024", "B"), (4, "3/2/2024", "A"), (5, "x", "C")]
    rows = [(7, i, day, *[country if n == "customer_country" else None for n in names]) for i, day, country in sales]
    schema = "sale_customer_id int, id int, sale_date string, " + ", ".join(f"{n} string" for n in names)
    got = customers.customer_history(spark.createDataFrame(rows, schema)).orderBy("valid_from").collect()
    assert [(str(r["valid_from"]), str(r["valid_to"]), r["country"]) for r in got] == [
        ("2024-03-01", "2024-03-04", "A"), ("2024-03-05", "2024-03-08", "B"), ("2024-03-09", "None", "A")]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_model_reconciliation(spark, folder_name):
    folder = data_dir(folder_name)
    assert_matches_sql(reconciliation.model_reconciliation_job(spark, folder), folder,
                       reconciliation.MODEL_RECONCILIATION_SQL)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_category_seasonality(spark, folder_name):
    folder = data_dir(folder_name)
    assert_matches_sql(seasonality.category_seasonality_job(spark, folder), folder,
                       seasonality.CATEGORY_SEASONALITY_SQL)


def test_records_get_standard_names(spark, tmp_path):
    # Made-up records: one name in several spellings, and fields without a name.
    spellings = [("Acme", "b"), ("ACME ", None), ("Acme", "B"), (" acme", ""), ("Äcme", "B"), (None, "b ")]
    blank = dict.fromkeys(EXPORT_COLUMNS)
    rows = [tuple((blank | {"id": str(i), "store_name": store, "store_city": city, "supplier_city": "B",
                            "customer_first_name": store}).values()) for i, (store, city) in enumerate(spellings)]
    records = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in EXPORT_COLUMNS))
    names.clean_names(spark, records, str(tmp_path))
    cleaned = spark.read.parquet(f"{tmp_path}/records")
    assert cleaned.columns == records.columns
    got = cleaned.orderBy("id").select("store_name", "store_city", "customer_first_name").collect()
    assert [tuple(r) for r in got] == [
        ("Acme", "B", "Acme"), ("Acme", None, "ACME "), ("Acme", "B", "Acme"), ("Acme", "", " acme"),
        ("Äcme", "B", "Äcme"), (None, "B", None)]
