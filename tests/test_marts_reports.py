"""Marts and report questions against independent DuckDB statements, plus hand-built cases."""

from __future__ import annotations

from decimal import Decimal

import pytest
from warehouse_support import assert_matches_sql, data_dir, rows_of_spark

from tallyhouse.operators import number_rows, rank_by
from tallyhouse.plans import marts, reports

CASES = [
    (marts.mart_products_job, marts.MART_PRODUCTS_SQL),
    (marts.mart_customers_job, marts.MART_CUSTOMERS_SQL),
    (marts.mart_time_job, marts.MART_TIME_SQL),
    (marts.mart_stores_job, marts.MART_STORES_SQL),
    (marts.mart_suppliers_job, marts.MART_SUPPLIERS_SQL),
    (marts.mart_product_quality_job, marts.MART_PRODUCT_QUALITY_SQL),
    (reports.top_products_job, reports.TOP_PRODUCTS_SQL),
    (reports.category_revenue_job, reports.CATEGORY_REVENUE_SQL),
    (reports.product_ratings_job, reports.PRODUCT_RATINGS_SQL),
    (reports.top_customers_job, reports.TOP_CUSTOMERS_SQL),
    (reports.customers_by_country_job, reports.CUSTOMERS_BY_COUNTRY_SQL),
    (reports.customer_avg_order_job, reports.CUSTOMER_AVG_ORDER_SQL),
    (reports.sales_trends_job, reports.SALES_TRENDS_SQL),
    (reports.period_comparison_job, reports.PERIOD_COMPARISON_SQL),
    (reports.quarterly_trends_job, reports.QUARTERLY_TRENDS_SQL),
    (reports.monthly_avg_order_job, reports.MONTHLY_AVG_ORDER_SQL),
    (reports.top_stores_job, reports.TOP_STORES_SQL),
    (reports.sales_by_store_geo_job, reports.SALES_BY_STORE_GEO_SQL),
    (reports.store_avg_order_job, reports.STORE_AVG_ORDER_SQL),
    (reports.top_suppliers_job, reports.TOP_SUPPLIERS_SQL),
    (reports.supplier_avg_price_job, reports.SUPPLIER_AVG_PRICE_SQL),
    (reports.sales_by_supplier_country_job, reports.SALES_BY_SUPPLIER_COUNTRY_SQL),
    (reports.rating_extremes_job, reports.RATING_EXTREMES_SQL),
    (reports.rating_sales_corr_job, reports.RATING_SALES_CORR_SQL),
    (reports.most_reviewed_job, reports.MOST_REVIEWED_SQL),
    (reports.time_series_readback_job, reports.TIME_SERIES_READBACK_SQL),
    (reports.mart_page_job, reports.MART_PAGE_SQL),
    (reports.mart_lookup_job, reports.MART_LOOKUP_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder_name, job, sql):
    folder = data_dir(folder_name)
    assert_matches_sql(job(spark, folder), folder, sql)


DISTRIBUTED = [c for c in CASES if c[0].__name__ in {
    "mart_products_job", "mart_customers_job", "mart_stores_job", "mart_suppliers_job",
    "mart_product_quality_job", "time_series_readback_job", "mart_page_job", "mart_lookup_job",
}]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", DISTRIBUTED, ids=[c[0].__name__ for c in DISTRIBUTED])
def test_distributed_path_matches_duckdb(spark, folder_name, job, sql):
    folder = data_dir(folder_name)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_approx_customers_by_country(spark):
    import duckdb

    folder = data_dir("sf0.01")
    got = dict(rows_of_spark(reports.approx_customers_by_country_job(spark, folder)))
    exact = dict(duckdb.sql(
        f"SELECT customer_country, count(DISTINCT sale_customer_id) FROM "
        f"read_parquet('{folder}/pet_sale_staging.parquet') GROUP BY 1"
    ).fetchall())
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        if v < 100:
            assert got[k] == v
        else:
            assert abs(got[k] - v) <= 0.05 * v


def test_rank_ties_gaps_and_nulls(spark):
    df = spark.createDataFrame([(1, 9), (2, 9), (3, 4), (4, None), (5, 1)], "id int, v int")
    out = dict(rows_of_spark(rank_by(df, "v", "r").select("id", "r")))
    assert out == {1: 1, 2: 1, 3: 3, 5: 4, 4: 5}


def test_rating_rank_puts_null_after_lowest(spark):
    df = spark.createDataFrame([(1, Decimal("5.0")), (2, None), (3, Decimal("1.0"))], "id int, v decimal(3,1)")
    assert dict(rows_of_spark(rank_by(df, "v", "r").select("id", "r"))) == {1: 1, 2: 3, 3: 2}


def test_rank_matches_plain_rank_on_many_partitions(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(0, 20000, numPartitions=7).select(
        F.col("id"), (F.col("id") * 7919 % 997).alias("v")
    )
    ours = rank_by(df, "v", "r").select("id", "r")
    plain = df.select("id", F.rank().over(Window.orderBy(F.col("v").desc())).alias("r"))
    assert ours.exceptAll(plain).count() == 0 and plain.exceptAll(ours).count() == 0


def test_number_rows_dense_and_unique(spark):
    from pyspark.sql import functions as F

    df = spark.range(0, 5000, numPartitions=5).select((F.col("id") * 31 % 5000).alias("k"))
    out = number_rows(df, [F.col("k")], "n")
    assert out.where(F.col("n") != F.col("k") + 1).count() == 0


def test_supplier_average_price_counts_sale_rows(spark):
    fact = spark.createDataFrame(
        [(1, 10, Decimal("1.00")), (1, 10, Decimal("1.00")), (1, 10, Decimal("1.00")), (1, 30, Decimal("1.00"))],
        "supplier_id bigint, product_id bigint, total_price decimal(10,2)",
    )
    product = spark.createDataFrame(
        [(10, Decimal("10.00")), (30, Decimal("30.00"))], "product_id bigint, price decimal(10,2)"
    )
    supplier = spark.createDataFrame([(1, "S", "C")], "supplier_id bigint, supplier_name string, supplier_country string")
    row = marts.mart_suppliers(fact, supplier, product).collect()[0]
    assert row["avg_product_price"] == 15.0 and row["total_orders"] == 4 and row["supplier_rank"] == 1


def test_mart_page_over_another_mart_and_deep_page(spark):
    from warehouse_support import duck_for

    folder = data_dir("sf0.01")
    products = marts.mart_products_job(spark, folder)
    page = reports.mart_page(products, start=20, n=7, rank="sales_rank", key="product_id",
                             columns=("product_id", "sales_rank"))
    expected = duck_for(folder).sql(
        f"SELECT * FROM (SELECT (row_number() OVER (ORDER BY sales_rank, product_id))::INTEGER AS position, "
        f"product_id, sales_rank FROM ({marts.MART_PRODUCTS_SQL})) WHERE position > 20 AND position <= 27"
    ).fetchall()
    assert sorted(rows_of_spark(page)) == sorted(expected)


def test_rank_equals_plain_rank_on_random_ties_and_nulls(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    @settings(max_examples=8, deadline=None)
    @given(st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=1, max_size=60))
    def check(values):
        df = spark.createDataFrame(list(enumerate(values)), "id int, v int").repartition(3)
        ours = rank_by(df, "v", "r").select("id", "r")
        plain = df.select("id", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())).alias("r"))
        assert sorted(ours.collect()) == sorted(plain.collect())

    check()
