"""Products that the same customer buys on the same day.

Repeated sales of a product within a basket are reduced to one line before baskets are joined to
themselves, so a best seller adds at most one line to a basket. Counts per product come from
the same stored lines, which means that the fact is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import join_by_value, materialize
from tallyhouse.tables import read_table

BASKET = ["customer_id", "date_id"]


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Per pair of products that share a basket: the baskets of both and of each, and the lift.

    A basket is what one customer bought on one day. A lift of 1 is what chance would give. Sales
    without customer, day or product are left out.
    """
    lines = materialize(fact.select(*BASKET, "product_id").dropna().distinct())
    total = lines.select(*BASKET).distinct().count()
    pairs = (
        lines.withColumnRenamed("product_id", "product_a")
        .join(lines.withColumnRenamed("product_id", "product_b"), BASKET)
        .where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    )
    for side in ("a", "b"):
        held = lines.groupBy(F.col("product_id").alias(f"product_{side}")).agg(
            F.count(F.lit(1)).alias(f"baskets_{side}"))
        pairs = join_by_value(pairs, f"product_{side}", held)
    expected = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.select(
        "product_a", "product_b", "baskets", "baskets_a", "baskets_b",
        (F.col("baskets").cast("double") * total / expected).alias("lift"))


def products_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    return products_bought_together(read_table(spark, folder, "star_fact_sale"))


# DuckDB statement of the same report over the stored sales.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH line AS (SELECT DISTINCT customer_id, date_id, product_id FROM star_fact_sale
              WHERE customer_id IS NOT NULL AND date_id IS NOT NULL AND product_id IS NOT NULL),
held AS (SELECT product_id, count(*) AS n FROM line GROUP BY product_id),
pair AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
         FROM line a JOIN line b USING (customer_id, date_id) WHERE a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
       baskets::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT customer_id, date_id FROM line)) / (a.n * b.n) AS lift
FROM pair JOIN held a ON a.product_id = product_a JOIN held b ON b.product_id = product_b
"""
