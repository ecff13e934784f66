"""How strong each calendar month is for each product category.

Only years whose sales cover all twelve months count, so that a partial year doesn't tilt the
result. Sales are added up per product and month before they meet the product table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import materialize
from tallyhouse.tables import read_star


def category_seasonality(fact: DataFrame, product: DataFrame, date: DataFrame) -> DataFrame:
    """Twelve rows per category: revenue of the month and its index, 1 being an average month."""
    dated = date.where("year IS NOT NULL AND month IS NOT NULL").select("date_id", "year", "month")
    by_product = fact.join(dated, "date_id").groupBy("product_id", "year", "month").agg(
        F.sum("total_price").alias("revenue"))
    monthly = materialize(by_product.join(product.select("product_id", "category"), "product_id").groupBy(
        "category", "year", "month").agg(F.sum("revenue").alias("revenue")))
    complete = monthly.groupBy("year").agg(F.count_distinct("month").alias("months")).where("months = 12")

    def in_month(m: int):
        return F.coalesce(F.sum(F.when(F.col("month") == m, F.col("revenue"))), F.lit(0)).cast("double")

    totals = monthly.join(complete, "year", "left_semi").groupBy("category").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("total"),
        F.array(*map(in_month, range(1, 13))).alias("months"))
    return totals.select("category", "total", F.posexplode("months").alias("at", "revenue")).select(
        "category", (F.col("at") + 1).alias("month"), "revenue",
        F.when(F.col("total") != 0, 12 * F.col("revenue") / F.col("total")).alias("seasonal_index"))


def category_seasonality_job(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return category_seasonality(star.fact, star.product, star.date)


# DuckDB statement of the same report over the stored star tables.
CATEGORY_SEASONALITY_SQL = """
WITH sale AS (SELECT category, year, month, total_price FROM star_fact_sale JOIN star_date USING (date_id)
              JOIN star_product USING (product_id) WHERE year IS NOT NULL AND month IS NOT NULL),
used AS (SELECT * FROM sale WHERE year IN (SELECT year FROM sale GROUP BY year HAVING count(DISTINCT month) = 12)),
grid AS (SELECT category, m::INTEGER AS month FROM (SELECT DISTINCT category FROM used), range(1, 13) r(m)),
filled AS (SELECT g.category, g.month, coalesce(sum(u.total_price), 0)::DOUBLE AS revenue FROM grid g LEFT JOIN used u
           ON g.category IS NOT DISTINCT FROM u.category AND g.month = u.month GROUP BY ALL)
SELECT category, month, revenue, 12 * revenue / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS seasonal_index
FROM filled"""
