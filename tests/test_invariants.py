"""Invariants: independence from input order and partitioning, revenue conservation, restarts."""

from __future__ import annotations

import tempfile

import pytest
from warehouse_support import data_dir, duck_for, rows_of_spark
from pyspark.sql import functions as F

from tallyhouse.plans import checks, marts, refresh
from tallyhouse.tables import read_star, read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_marts_ignore_partitioning(spark):
    s = read_star(spark, data_dir("sf0.01"))
    fact = s.fact.repartition(5, F.rand(11))
    assert _same(marts.mart_products(s.fact, s.product), marts.mart_products(fact, s.product))
    assert _same(marts.mart_customers(s.fact.coalesce(1), s.customer), marts.mart_customers(fact, s.customer))


def test_mart_revenue_equals_joinable_fact_revenue(spark):
    folder = data_dir("odd")
    s = read_star(spark, folder)
    con = duck_for(folder)
    joinable = con.sql(
        "SELECT sum(total_price)::DOUBLE FROM star_fact_sale f JOIN star_store s USING (store_id)"
    ).fetchall()[0][0]
    got = marts.mart_stores(s.fact, s.store).agg(F.sum("total_revenue")).collect()[0][0]
    assert abs(got - joinable) < 1e-6 * abs(joinable)
    products = con.sql(
        "SELECT sum(total_price)::DOUBLE FROM star_fact_sale f JOIN star_product p USING (product_id)"
    ).fetchall()[0][0]
    got = marts.mart_products(s.fact, s.product).agg(F.sum("total_revenue")).collect()[0][0]
    assert abs(got - products) < 1e-6 * abs(products)


def test_refresh_restarts_to_the_same_outputs(spark):
    staging = read_table(spark, data_dir("sf0.001"), "pet_sale_staging")
    whole = tempfile.mkdtemp(prefix="refresh-whole-")
    resumed = tempfile.mkdtemp(prefix="refresh-resumed-")
    expected = dict(rows_of_spark(refresh.refresh_warehouse(spark, staging, whole)))
    assert expected == dict(duck_for(data_dir("sf0.001")).sql(refresh.WAREHOUSE_REFRESH_SQL).fetchall())
    partial = dict(rows_of_spark(refresh.refresh_warehouse(spark, staging, resumed, until="marts")))
    assert set(partial) == set(expected)
    again = dict(rows_of_spark(refresh.refresh_warehouse(spark, staging, resumed)))
    again_twice = dict(rows_of_spark(refresh.refresh_warehouse(spark, staging, resumed)))
    assert again == expected == again_twice

    from tallyhouse.sinks import graph, key_value
    from tallyhouse.sinks.target import Target

    for root in (whole, resumed):
        nodes = graph.read_nodes(spark, Target(f"{root}/sinks/graph"), "ReportStoresSales", ["store_id"])
        assert nodes.count() == expected["mart_stores"]
        assert nodes.select("store_id").distinct().count() == nodes.count()
        hashes = key_value.read_hashes(spark, Target(f"{root}/sinks/key_value/hashes"))
        assert hashes.count() == sum(expected[m] for m in refresh.MART_DATASETS)
        lists = key_value.read_index(spark, Target(f"{root}/sinks/key_value/lists"))
        assert lists.count() == hashes.count()
    whole_cols = spark.read.parquet(f"{whole}/sinks/columnar/report_customers_sales")
    resumed_cols = spark.read.parquet(f"{resumed}/sinks/columnar/report_customers_sales")
    assert _same(whole_cols, resumed_cols)


def test_refresh_repeats_a_stopped_write_without_copies(spark, monkeypatch):
    staging = read_table(spark, data_dir("sf0.001"), "pet_sale_staging")
    out = tempfile.mkdtemp()
    mark = refresh._mark_done

    def stop_before_marker(spark, root, step, counts):
        if step in stops:
            stops.remove(step)
            raise KeyboardInterrupt(step)
        mark(spark, root, step, counts)

    stops = ["graph", "key_value"]
    monkeypatch.setattr(refresh, "_mark_done", stop_before_marker)
    for _ in range(2):
        with pytest.raises(KeyboardInterrupt):
            refresh.refresh_warehouse(spark, staging, out)
    counts = dict(rows_of_spark(refresh.refresh_warehouse(spark, staging, out)))
    assert spark.read.parquet(f"{out}/sinks/graph/ReportStoresSales").count() == counts["mart_stores"]
    marts_rows = sum(n for name, n in counts.items() if name.startswith("mart_"))
    assert spark.read.parquet(f"{out}/sinks/key_value/hashes").count() == marts_rows

    with pytest.raises(ValueError, match="other input"):
        refresh.refresh_warehouse(spark, staging.limit(10), out)


def test_strict_refresh_stops_again_on_resume(spark):
    staging = read_table(spark, data_dir("odd"), "pet_sale_staging")
    out = tempfile.mkdtemp()
    refresh.refresh_warehouse(spark, staging, out, until="checks")
    for _ in range(2):
        with pytest.raises(checks.IntegrityError):
            refresh.refresh_warehouse(spark, staging, out, strict=True, until="checks")
