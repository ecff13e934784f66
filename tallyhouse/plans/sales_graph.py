"""The warehouse as a graph: who bought, sold and supplied which products.

Customers, products, stores and suppliers become nodes, also those without sales. Sales become one
relationship per pair of nodes and kind, with the number of orders, the units and the revenue
between the two. The fact is added up per pair before it meets the dimensions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import one_row_per_key
from tallyhouse.session import fresh_folder
from tallyhouse.sinks import graph
from tallyhouse.sinks.graph import Relationship
from tallyhouse.sinks.target import Target
from tallyhouse.tables import Star, read_star

NODE_KEYS = {"Customer": "customer_id", "Product": "product_id", "Store": "store_id", "Supplier": "supplier_id"}

RELATIONSHIPS = [
    Relationship("BOUGHT", "Customer", "customer_id", "Product", "product_id"),
    Relationship("SOLD", "Store", "store_id", "Product", "product_id"),
    Relationship("SUPPLIED", "Supplier", "supplier_id", "Product", "product_id"),
]


def sale_nodes(star: Star) -> dict[str, DataFrame]:
    """The nodes of each label: one per id, copies left out."""
    tables = {"Customer": star.customer, "Product": star.product, "Store": star.store, "Supplier": star.supplier}
    return {label: one_row_per_key(table.where(F.col(key).isNotNull()), [key], [F.xxhash64(*table.columns)])
            for label, key in NODE_KEYS.items() for table in [tables[label]]}


def sale_relationships(star: Star, link: Relationship) -> DataFrame:
    """The sales between the nodes of one kind of relationship, added up per pair."""
    pairs = star.fact.where(F.col(link.source_key).isNotNull() & F.col(link.target_key).isNotNull()).groupBy(
        *link.key).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_price").cast("double").alias("revenue"))
    tables = {"Customer": star.customer, "Product": star.product, "Store": star.store, "Supplier": star.supplier}
    for label, key in ((link.source, link.source_key), (link.target, link.target_key)):
        pairs = pairs.join(tables[label].select(key), key, "left_semi")
    return pairs.select(*link.key, "orders", "units", "revenue")


def write_sales_graph(star: Star, target: Target, run: int | None = None) -> dict[str, int]:
    """Merge all nodes, then all relationships, into the graph; how many of each were written."""
    written = {label: graph.merge_nodes(nodes, label, [NODE_KEYS[label]], target, run)
               for label, nodes in sale_nodes(star).items()}
    return written | {link.kind: graph.merge_relationships(sale_relationships(star, link), link, target, run)
                      for link in RELATIONSHIPS}


def read_sales_graph(spark: SparkSession, target: Target) -> DataFrame:
    """All current relationships: relationship, from_id, product_id, orders, units and revenue."""
    return reduce(DataFrame.unionByName, [
        graph.read_relationships(spark, target, link).select(
            F.lit(link.kind).alias("relationship"), F.col(link.source_key).alias("from_id"),
            "product_id", "orders", "units", "revenue") for link in RELATIONSHIPS])


def warehouse_to_graph_job(spark: SparkSession, folder: str) -> DataFrame:
    """The star of ``folder`` written to a new graph, and its relationships."""
    target = Target(fresh_folder(spark, "sales-graph"))
    write_sales_graph(read_star(spark, folder), target)
    return read_sales_graph(spark, target)


WAREHOUSE_TO_GRAPH_SQL = "\nUNION ALL\n".join(f"""
SELECT '{link.kind}' AS relationship, {link.source_key} AS from_id, product_id, count(*) AS orders,
       sum(quantity)::BIGINT AS units, sum(total_price)::DOUBLE AS revenue
FROM star_fact_sale
WHERE {link.source_key} IN (SELECT {link.source_key} FROM star_{link.source.lower()} WHERE {link.source_key} IS NOT NULL)
  AND product_id IN (SELECT product_id FROM star_product WHERE product_id IS NOT NULL)
GROUP BY {link.source_key}, product_id""" for link in RELATIONSHIPS)
