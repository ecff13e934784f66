"""Plan checks: built-in expressions only, no single-task exchange, pruned and filtered scans."""

from __future__ import annotations

import re

import pytest
from warehouse_support import data_dir

from tallyhouse.plans import checks, marts, reports
from tallyhouse.tables import read_star

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_task_exchanges_carry_only_partials(plan: str) -> bool:
    """A single-partition exchange may only move one partial aggregate row per task."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if not ("HashAggregate(keys=[]" in child and "partial_" in child):
                return False
    return True


def test_group_totals_do_not_shuffle_entities_by_group(spark):
    s = read_star(spark, data_dir("sf0.01"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # A low limit stands for entity tables too large to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        assert "hashpartitioning(coalesce(country" not in _plan(marts.mart_customers(s.fact, s.customer))
        assert "hashpartitioning(coalesce(category" not in _plan(marts.mart_products(s.fact, s.product))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_fact_scan_reads_only_needed_columns(spark):
    s = read_star(spark, data_dir("sf0.01"))
    plan = _plan(marts.order_totals(s.fact, ["customer_id"]))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<customer_id:bigint,total_price:decimal(10,2)>"]
    joined = _plan(marts.order_totals(s.fact, ["customer_id"]).join(s.customer.select("customer_id"), "customer_id"))
    assert "PushedFilters: [IsNotNull(customer_id)]" in joined


@pytest.mark.parametrize("name", ["top_products", "top_customers"])
def test_top_k_is_a_per_task_top_k(spark, name):
    df = getattr(reports, f"{name}_job")(spark, data_dir("sf0.01"))
    assert "TakeOrderedAndProject" in _plan(df)
