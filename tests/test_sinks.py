"""Sink shapes and writers, read back from their file-backed stores."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from warehouse_support import assert_same_rows, data_dir, duck_for, rows_of_spark

from tallyhouse.plans import marts, report_jobs
from tallyhouse.sinks import graph, key_value
from tallyhouse.sinks.target import Target


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_columnar_is_non_nullable_and_matches_mart(spark, folder):
    got = report_jobs.sink_columnar_job(spark, folder)
    expected = duck_for(folder).sql(
        f"SELECT product_id, coalesce(product_name, ''), coalesce(category, ''), "
        f"coalesce(total_quantity_sold, 0), coalesce(total_revenue, 0), coalesce(avg_rating, 0), "
        f"coalesce(total_reviews, 0), coalesce(category_total_revenue, 0), coalesce(sales_rank, 0) "
        f"FROM ({marts.MART_PRODUCTS_SQL})"
    ).fetchall()
    assert_same_rows(rows_of_spark(got), expected)
    assert got.where("product_name IS NULL OR avg_rating IS NULL").count() == 0


def test_wide_column_equals_monthly_mart(spark, folder):
    got = report_jobs.sink_wide_column_job(spark, folder)
    assert got.columns == report_jobs.TIME_COLUMNS
    assert_same_rows(rows_of_spark(got), duck_for(folder).sql(marts.MART_TIME_SQL).fetchall())


def test_wide_column_rejects_repeated_key(spark):
    from tallyhouse.plans.checks import IntegrityError
    from tallyhouse.sinks.wide_column import write_wide_column

    df = spark.createDataFrame([(2021, 1, 1.0), (2021, 1, 2.0)], "year int, month int, v double")
    target = Target(tempfile.mkdtemp(prefix="wide-"))
    with pytest.raises(IntegrityError):
        write_wide_column(df, ["year", "month"], target, ["year"], ["month"])
    assert not os.listdir(target.path)


def test_graph_nodes_merge_on_key(spark, folder):
    got = report_jobs.sink_graph_nodes_job(spark, folder)
    expected = [("ReportStoresSales", *r) for r in duck_for(folder).sql(marts.MART_STORES_SQL).fetchall()]
    assert_same_rows(rows_of_spark(got), expected)

    target = Target(tempfile.mkdtemp(prefix="graph-"))
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    second = spark.createDataFrame([(2, "B"), (3, "c")], "k bigint, v string")
    graph.merge_nodes(first, "L", ["k"], target)
    graph.merge_nodes(second, "L", ["k"], target)
    graph.merge_nodes(second, "L", ["k"], target)
    nodes = sorted(rows_of_spark(graph.read_nodes(spark, target, "L", ["k"])))
    assert nodes == [("L", 1, "a"), ("L", 2, "B"), ("L", 3, "c")]


def test_documents_are_flat_json_with_nulls(spark, folder):
    got = report_jobs.sink_documents_job(spark, folder).collect()
    expected = {r[0]: r for r in duck_for(folder).sql(marts.MART_SUPPLIERS_SQL).fetchall()}
    assert len(got) == len(expected)
    fields = ["supplier_id", "supplier_name", "supplier_country", "total_revenue",
              "avg_product_price", "total_orders", "supplier_rank"]
    for row in got:
        doc = json.loads(row["document"])
        assert sorted(doc) == sorted(fields)
        exp = dict(zip(fields, expected[row["supplier_id"]]))
        for k, v in exp.items():
            if isinstance(v, float):
                assert doc[k] == pytest.approx(v, rel=1e-9)
            else:
                assert doc[k] == v


def test_kv_hashes_are_strings(spark, folder):
    got = {r["hash_key"]: r["fields"] for r in report_jobs.sink_kv_hashes_job(spark, folder).collect()}
    months = duck_for(folder).sql(marts.MART_TIME_SQL).fetchall()
    assert len(got) == len(months)
    y, m, revenue, orders, avg = sorted(months)[0]
    fields = got[f"report_time_sales:{y}_{m}"]
    assert fields["period_id"] == f"{y}_{m}" and fields["year"] == str(y)
    assert fields["total_orders"] == str(orders)
    assert fields["total_revenue"] == f"{revenue:.2f}" and "E" not in fields["total_revenue"]
    assert fields["avg_order_value"] == f"{avg:.6f}"


def test_kv_null_field_is_empty_string(spark):
    mart = spark.createDataFrame([(2021, 3, None, 0, None)],
                                 "year int, month int, total_revenue double, total_orders bigint, avg_order_value double")
    row = key_value.hash_rows(mart, key_value.REPORTS["report_time_sales"]).collect()[0]
    assert row["hash_key"] == "report_time_sales:2021_3"
    assert row["fields"]["total_revenue"] == "" and row["fields"]["avg_order_value"] == ""


def test_kv_index_positions_follow_rank(spark, folder):
    got = report_jobs.sink_kv_index_job(spark, folder)
    con = duck_for(folder)
    expected = [
        ("report_products_sales", i, f"report_products_sales:{pid}")
        for i, (pid,) in enumerate(con.sql(
            f"SELECT product_id FROM ({marts.MART_PRODUCTS_SQL}) ORDER BY sales_rank, product_id").fetchall())
    ]
    products = got.where("list_key = 'report_products_sales'")
    assert_same_rows(rows_of_spark(products), expected)
    assert got.select("list_key").distinct().count() == 6


def test_hashes_written_from_workers_with_a_client(spark, tmp_path):
    spark.sparkContext.addPyFile(os.path.join(os.path.dirname(__file__), "tests_support_client.py"))
    from tests_support_client import FileClient

    out = str(tmp_path / "client")
    os.makedirs(out)
    mart = spark.createDataFrame([(2021, m, 1.0, 1, 1.0) for m in range(1, 13)],
                                 "year int, month int, total_revenue double, total_orders bigint, avg_order_value double").repartition(3)
    hashes = key_value.hash_rows(mart, key_value.REPORTS["report_time_sales"])
    key_value.write_hashes_with_client(hashes, lambda: FileClient(out), batch_size=5)
    written = {}
    for name in os.listdir(out):
        with open(os.path.join(out, name)) as fh:
            for line in fh:
                op = json.loads(line)
                written[op["key"]] = op["mapping"]
    assert len(written) == 12 and written["report_time_sales:2021_12"]["month"] == "12"


@pytest.mark.parametrize("job,name_col", [
    (report_jobs.reports_to_columnar_job, "table_name"),
    (report_jobs.reports_to_wide_column_job, "table_name"),
    (report_jobs.reports_to_documents_job, "collection"),
])
def test_report_jobs_count_mart_rows(spark, folder, job, name_col):
    got = {r[0]: r[1] for r in job(spark, folder).collect()}
    con = duck_for(folder)
    for table, sql in [("report_products_sales", marts.MART_PRODUCTS_SQL),
                       ("report_customers_sales", marts.MART_CUSTOMERS_SQL),
                       ("report_time_sales", marts.MART_TIME_SQL),
                       ("report_stores_sales", marts.MART_STORES_SQL),
                       ("report_suppliers_sales", marts.MART_SUPPLIERS_SQL),
                       ("report_product_quality", marts.MART_PRODUCT_QUALITY_SQL)]:
        assert got[table] == con.sql(f"SELECT count(*) FROM ({sql})").fetchall()[0][0]


def test_graph_and_key_value_jobs(spark, folder):
    graph_counts = dict(rows_of_spark(report_jobs.reports_to_graph_job(spark, folder)))
    kv = {r[0]: (r[1], r[2]) for r in report_jobs.reports_to_key_value_job(spark, folder).collect()}
    n_products = duck_for(folder).sql(f"SELECT count(*) FROM ({marts.MART_PRODUCTS_SQL})").fetchall()[0][0]
    assert graph_counts["ReportProductsSales"] == n_products
    assert kv["report_products_sales"] == (n_products, n_products)
    assert len(kv) == 6 and len(graph_counts) == 6


def test_connector_targets_name_their_table():
    jdbc = Target(format="jdbc", options={"url": "jdbc:clickhouse://h/db"}, name_option="dbtable")
    docs = Target(format="mongodb", options={"database": "reports"}, name_option="collection")
    assert jdbc.child("report_time_sales").options == {"url": "jdbc:clickhouse://h/db", "dbtable": "report_time_sales"}
    assert docs.child("report_stores_sales").options["collection"] == "report_stores_sales"
    assert Target("/out").child("t").path == "/out/t"
