"""How many customers of each first-purchase month come back, and what they have spent by then."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.tables import read_star


def customer_cohorts(fact: DataFrame, date: DataFrame) -> DataFrame:
    """One row per cohort and month in which any of its customers bought.

    Sales are first added up per customer and month, so the window that finds a customer's first month
    never holds more rows than there are months, however much one customer buys.
    """
    dated = date.where("year IS NOT NULL AND month IS NOT NULL").select(
        "date_id", (F.col("year") * 12 + F.col("month") - 1).alias("at"))
    monthly = fact.where("customer_id IS NOT NULL").join(dated, "date_id").groupBy("customer_id", "at").agg(
        F.sum("total_price").alias("spent"))
    first = F.min("at").over(Window.partitionBy("customer_id"))
    cohorts = monthly.withColumn("first", first).groupBy("first", "at").agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("spent"), F.lit(0)).alias("revenue"))
    so_far = Window.partitionBy("first").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    # All customers of a cohort bought in its first month.
    size = F.first("customers").over(so_far)
    return cohorts.select(
        F.floor(F.col("first") / 12).cast("int").alias("cohort_year"),
        (F.pmod("first", F.lit(12)) + 1).cast("int").alias("cohort_month"),
        (F.col("at") - F.col("first")).cast("int").alias("months_since"),
        "customers", (F.col("customers") / size).alias("retention"),
        F.col("revenue").cast("double").alias("revenue"),
        F.sum("revenue").over(so_far).cast("double").alias("revenue_to_date"))


def customer_cohorts_job(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return customer_cohorts(star.fact, star.date)


# DuckDB statement of the same report over the stored star tables.
CUSTOMER_COHORTS_SQL = """
WITH sale AS (SELECT customer_id, make_date(year, month, 1) AS sold_in, total_price
              FROM star_fact_sale JOIN star_date USING (date_id)
              WHERE customer_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL),
started AS (SELECT customer_id, min(sold_in) AS first FROM sale GROUP BY customer_id),
size AS (SELECT first, count(*) AS customers FROM started GROUP BY first),
bought AS (SELECT first, sold_in, count(DISTINCT customer_id) AS customers, coalesce(sum(total_price), 0) AS revenue
           FROM sale JOIN started USING (customer_id) GROUP BY first, sold_in)
SELECT year(first)::INTEGER AS cohort_year, month(first)::INTEGER AS cohort_month,
       date_diff('month', first, sold_in)::INTEGER AS months_since, b.customers, b.customers / s.customers AS retention,
       revenue::DOUBLE AS revenue, (sum(revenue) OVER (PARTITION BY first ORDER BY sold_in))::DOUBLE AS revenue_to_date
FROM bought b JOIN size s USING (first)"""
