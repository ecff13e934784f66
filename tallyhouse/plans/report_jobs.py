"""Report jobs: the six marts written to each kind of store, and single-sink jobs.

The marts are built once per job and each written once. Row counts come from the writes
themselves, so a job needs no way to read its target back.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import materialize
from tallyhouse.plans import marts
from tallyhouse.session import fresh_folder
from tallyhouse.sinks import columnar, documents, graph, key_value, wide_column
from tallyhouse.sinks.target import Target
from tallyhouse.tables import read_star

MART_KEYS = {
    "report_products_sales": ["product_id"],
    "report_customers_sales": ["customer_id"],
    "report_time_sales": ["year", "month"],
    "report_stores_sales": ["store_id"],
    "report_suppliers_sales": ["supplier_id"],
    "report_product_quality": ["product_id"],
}

NODE_LABELS = {
    "report_products_sales": "ReportProductsSales",
    "report_customers_sales": "ReportCustomersSales",
    "report_time_sales": "ReportTimeSales",
    "report_stores_sales": "ReportStoresSales",
    "report_suppliers_sales": "ReportSuppliersSales",
    "report_product_quality": "ReportProductQuality",
}

# Wide-column layout: the monthly table is partitioned by year and clustered by month.
WIDE_LAYOUT = {"report_time_sales": (["year"], ["month"])}


def _counts(spark: SparkSession, rows: dict[str, int], name_col: str, count_col: str) -> DataFrame:
    return spark.createDataFrame(list(rows.items()), f"{name_col} string, {count_col} bigint")


def write_columnar_reports(marts_by_table: Mapping[str, DataFrame], target: Target) -> dict[str, int]:
    return {t: columnar.write_columnar(mart, MART_KEYS[t], target.child(t)) for t, mart in marts_by_table.items()}


def write_wide_column_reports(marts_by_table: Mapping[str, DataFrame], target: Target) -> dict[str, int]:
    return {t: wide_column.write_wide_column(mart, MART_KEYS[t], target.child(t), *WIDE_LAYOUT.get(t, (MART_KEYS[t], [])))
            for t, mart in marts_by_table.items()}


def write_graph_reports(
    marts_by_table: Mapping[str, DataFrame], target: Target, run: int | None = None
) -> dict[str, int]:
    return {NODE_LABELS[t]: graph.merge_nodes(mart, NODE_LABELS[t], MART_KEYS[t], target, run)
            for t, mart in marts_by_table.items()}


def write_document_reports(marts_by_table: Mapping[str, DataFrame], target: Target) -> dict[str, int]:
    return {t: documents.write_documents(mart, target.child(t)) for t, mart in marts_by_table.items()}


def write_key_value_reports(marts_by_table: Mapping[str, DataFrame], target: Target, run: int | None = None) -> int:
    """Write all hashes and lists; returns the number of the run."""
    hashes = reduce(DataFrame.unionByName, [
        key_value.hash_rows(mart, key_value.REPORTS[t]) for t, mart in marts_by_table.items()])
    run = key_value.write_hashes(hashes, target.child("hashes"), run)
    key_value.write_index(key_value.index_rows(marts_by_table), target.child("lists"), list(marts_by_table))
    return run


def reports_to_columnar(spark: SparkSession, marts_by_table: Mapping[str, DataFrame], target: Target) -> DataFrame:
    """Recreate the six columnar tables; one row per table with the rows written."""
    return _counts(spark, write_columnar_reports(marts_by_table, target), "table_name", "row_count")


def reports_to_wide_column(spark: SparkSession, marts_by_table: Mapping[str, DataFrame], target: Target) -> DataFrame:
    """Empty and refill the six keyed tables; one row per table with the rows written."""
    return _counts(spark, write_wide_column_reports(marts_by_table, target), "table_name", "row_count")


def reports_to_graph(spark: SparkSession, marts_by_table: Mapping[str, DataFrame], target: Target) -> DataFrame:
    """Merge the six marts as labelled nodes; one row per label with the nodes merged."""
    return _counts(spark, write_graph_reports(marts_by_table, target), "label", "node_count")


def reports_to_documents(spark: SparkSession, marts_by_table: Mapping[str, DataFrame], target: Target) -> DataFrame:
    """Replace the six collections; one row per collection with the documents written."""
    return _counts(spark, write_document_reports(marts_by_table, target), "collection", "document_count")


def reports_to_key_value(spark: SparkSession, marts_by_table: Mapping[str, DataFrame], target: Target) -> DataFrame:
    """Write hashes and rebuild the six key lists; per report the hashes that this run wrote
    and the length of its list."""
    run = write_key_value_reports(marts_by_table, target)
    hashes = key_value.read_hashes(spark, target.child("hashes"), run).groupBy(
        F.substring_index("hash_key", ":", 1).alias("report")).agg(F.count("hash_key").alias("hashes"))
    lists = key_value.read_index(spark, target.child("lists")).groupBy(
        F.col("list_key").alias("report")).agg(F.count("hash_key").alias("list_length"))
    reports = spark.createDataFrame([(t,) for t in marts_by_table], "report string")
    return reports.join(hashes, "report", "left").join(lists, "report", "left").fillna(0)


# Jobs over a warehouse folder holding the star tables; each writes to a fresh folder.

def _marts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six marts, each materialized once so that every writer reads stored rows."""
    return {t: materialize(m) for t, m in marts.build_marts(read_star(spark, folder)).items()}


def _fresh(spark: SparkSession, label: str) -> Target:
    return Target(fresh_folder(spark, label))


def reports_to_columnar_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports_to_columnar(spark, _marts(spark, folder), _fresh(spark, "columnar"))


def reports_to_wide_column_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports_to_wide_column(spark, _marts(spark, folder), _fresh(spark, "wide-column"))


def reports_to_graph_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports_to_graph(spark, _marts(spark, folder), _fresh(spark, "graph"))


def reports_to_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports_to_documents(spark, _marts(spark, folder), _fresh(spark, "documents"))


def reports_to_key_value_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports_to_key_value(spark, _marts(spark, folder), _fresh(spark, "key-value"))


def sink_columnar_job(spark: SparkSession, folder: str) -> DataFrame:
    target = _fresh(spark, "columnar")
    columnar.write_columnar(marts.mart_products_job(spark, folder), ["product_id"], target)
    return spark.read.format(target.format).load(target.path)


TIME_COLUMNS = ["year", "month", "total_revenue", "total_orders", "avg_order_value"]


def sink_wide_column_job(spark: SparkSession, folder: str) -> DataFrame:
    target = _fresh(spark, "wide-column")
    wide_column.write_wide_column(marts.mart_time_job(spark, folder), ["year", "month"], target, ["year"], ["month"])
    stored = spark.read.format(target.format).load(target.path)
    return stored.select(F.col("year").cast("int").alias("year"), *TIME_COLUMNS[1:])


def sink_graph_nodes_job(spark: SparkSession, folder: str) -> DataFrame:
    target = _fresh(spark, "graph")
    label = NODE_LABELS["report_stores_sales"]
    graph.merge_nodes(marts.mart_stores_job(spark, folder), label, ["store_id"], target)
    return graph.read_nodes(spark, target, label, ["store_id"])


def sink_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    target = _fresh(spark, "documents")
    documents.write_documents(marts.mart_suppliers_job(spark, folder), target)
    return documents.read_documents(spark, target, "supplier_id")


def sink_kv_hashes_job(spark: SparkSession, folder: str) -> DataFrame:
    target = _fresh(spark, "hashes")
    report = key_value.REPORTS["report_time_sales"]
    key_value.write_hashes(key_value.hash_rows(marts.mart_time_job(spark, folder), report), target)
    return key_value.read_hashes(spark, target)


def sink_kv_index_job(spark: SparkSession, folder: str) -> DataFrame:
    target = _fresh(spark, "lists")
    key_value.write_index(key_value.index_rows(_marts(spark, folder)), target)
    return key_value.read_index(spark, target)


# DuckDB statements of the same results over the stored star tables.

_MART_SQL = {
    "report_products_sales": marts.MART_PRODUCTS_SQL,
    "report_customers_sales": marts.MART_CUSTOMERS_SQL,
    "report_time_sales": marts.MART_TIME_SQL,
    "report_stores_sales": marts.MART_STORES_SQL,
    "report_suppliers_sales": marts.MART_SUPPLIERS_SQL,
    "report_product_quality": marts.MART_PRODUCT_QUALITY_SQL,
}


def _count_rows_sql(name_of) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name_of(t)}', count(*)::BIGINT FROM ({sql})" for t, sql in _MART_SQL.items()
    )


SINK_COLUMNAR_SQL = f"""
SELECT product_id, coalesce(product_name, '') AS product_name, coalesce(category, '') AS category,
       coalesce(total_quantity_sold, 0) AS total_quantity_sold, coalesce(total_revenue, 0) AS total_revenue,
       coalesce(avg_rating, 0) AS avg_rating, coalesce(total_reviews, 0) AS total_reviews,
       coalesce(category_total_revenue, 0) AS category_total_revenue, coalesce(sales_rank, 0) AS sales_rank
FROM ({marts.MART_PRODUCTS_SQL})"""

SINK_GRAPH_NODES_SQL = f"SELECT 'ReportStoresSales' AS label, * FROM ({marts.MART_STORES_SQL})"

_INDEX_ORDER = {
    "report_products_sales": ("sales_rank, product_id", "product_id::VARCHAR"),
    "report_customers_sales": ("customer_rank, customer_id", "customer_id::VARCHAR"),
    "report_time_sales": ("year NULLS LAST, month NULLS LAST", "year::VARCHAR || '_' || month::VARCHAR"),
    "report_stores_sales": ("store_rank, store_id", "store_id::VARCHAR"),
    "report_suppliers_sales": ("supplier_rank, supplier_id", "supplier_id::VARCHAR"),
    "report_product_quality": ("quality_rank, product_id", "product_id::VARCHAR"),
}

SINK_KV_INDEX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS list_key, (row_number() OVER (ORDER BY {order}) - 1)::BIGINT AS position, "
    f"'{t}:' || {ident} AS hash_key FROM ({_MART_SQL[t]})"
    for t, (order, ident) in _INDEX_ORDER.items()
)

REPORTS_TO_COLUMNAR_SQL = _count_rows_sql(lambda t: t)
REPORTS_TO_WIDE_COLUMN_SQL = _count_rows_sql(lambda t: t)
REPORTS_TO_DOCUMENTS_SQL = _count_rows_sql(lambda t: t)
REPORTS_TO_GRAPH_SQL = _count_rows_sql(lambda t: NODE_LABELS[t])
REPORTS_TO_KEY_VALUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}', count(*)::BIGINT, count(*)::BIGINT FROM ({sql})" for t, sql in _MART_SQL.items()
)
