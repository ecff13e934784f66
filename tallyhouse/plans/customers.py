"""Customer segments by buying habits, and the history of each customer's attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import nulls_last_key, parse_mdy
from tallyhouse.operators import count_before, materialize, one_row_per_key
from tallyhouse.plans.star import CUSTOMER_COLUMNS
from tallyhouse.tables import read_table


def customer_segments(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Per buying customer: scores of 1 to 5 for recency, frequency and spend.

    A score tells which fifth of all buying customers lies below the customer. Equal values share
    a score, and a missing value is the smallest. The segment is the three scores as digits.
    """
    scored = materialize(fact.groupBy("customer_id").agg(
        F.max("date_id").alias("last_date_id"), F.count(F.lit(1)).alias("order_count"),
        F.sum("total_price").alias("spent"),
    ).join(customer.select("customer_id"), "customer_id"))
    customers = scored.count()
    scores = {"recency_score": "last_date_id", "frequency_score": "order_count", "spend_score": "spent"}
    for score, measure in scores.items():
        scored = count_before(scored, measure, F.col(measure).asc_nulls_first(), score).withColumn(
            score, F.floor(5 * F.col(score) / customers).cast("int") + 1)
    return scored.select(
        F.col("customer_id").cast("bigint").alias("customer_id"), "last_date_id", "order_count",
        F.col("spent").cast("double").alias("total_spent"), *scores, F.concat(*scores).alias("segment"))


def customer_history(staging: DataFrame) -> DataFrame:
    """One row per version of a customer's attributes, with the first and last day it held.

    The row that the customer dimension would choose among a day's sales speaks for that day. A
    version lasts until the day before the attributes next differ; the latest has no last day.
    Sales without a customer or a real date are left out. Windows hold one row per customer and
    day, so a customer with very many sales stays small.
    """
    attributes = [source for source, _ in CUSTOMER_COLUMNS]
    dated = staging.select(
        "sale_customer_id", "id", parse_mdy("sale_date").alias("valid_from"), *attributes
    ).dropna(subset=["sale_customer_id", "valid_from"])
    daily = one_row_per_key(dated, ["sale_customer_id", "valid_from"], nulls_last_key(["id", *attributes]))
    by_day = Window.partitionBy("sale_customer_id").orderBy("valid_from")
    versions = daily.withColumn("now", F.struct(*attributes)).withColumn(
        "before", F.lag("now").over(by_day)).where(~F.col("now").eqNullSafe(F.col("before")))
    return versions.select(
        F.col("sale_customer_id").cast("int").alias("customer_id"), "valid_from",
        F.date_sub(F.lead("valid_from").over(by_day), 1).alias("valid_to"),
        *[F.col(source).alias(name) for source, name in CUSTOMER_COLUMNS])


def customer_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_segments(read_table(spark, folder, "star_fact_sale"), read_table(spark, folder, "star_customer"))


def customer_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_history(read_table(spark, folder, "pet_sale_staging"))


# DuckDB statements of the same results over the stored tables.
CUSTOMER_SEGMENTS_SQL = """
WITH m AS (SELECT f.customer_id, max(date_id) AS last_date_id, count(*) AS order_count, sum(total_price) AS spent
           FROM star_fact_sale f JOIN star_customer c ON f.customer_id = c.customer_id GROUP BY f.customer_id),
s AS (SELECT *, count(*) OVER () AS n,
             rank() OVER (ORDER BY last_date_id NULLS FIRST) - 1 AS older,
             rank() OVER (ORDER BY order_count) - 1 AS rarer,
             rank() OVER (ORDER BY spent NULLS FIRST) - 1 AS cheaper FROM m),
scored AS (SELECT *, (1 + 5 * older // n)::INTEGER AS r, (1 + 5 * rarer // n)::INTEGER AS f,
                  (1 + 5 * cheaper // n)::INTEGER AS p FROM s)
SELECT customer_id::BIGINT AS customer_id, last_date_id, order_count, spent::DOUBLE AS total_spent,
       r AS recency_score, f AS frequency_score, p AS spend_score, concat(r, f, p) AS segment
FROM scored
"""

CUSTOMER_HISTORY_SQL = """
WITH dated AS (
  SELECT sale_customer_id::INTEGER AS customer_id, id,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS valid_from,
         {'first_name': customer_first_name, 'last_name': customer_last_name, 'age': customer_age,
          'email': customer_email, 'country': customer_country, 'postal_code': customer_postal_code,
          'pet_type': customer_pet_type, 'pet_name': customer_pet_name, 'pet_breed': customer_pet_breed} AS a
  FROM pet_sale_staging WHERE sale_customer_id IS NOT NULL),
daily AS (
  SELECT * FROM dated WHERE valid_from IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, valid_from ORDER BY id, a.first_name, a.last_name, a.age,
          a.email, a.country, a.postal_code, a.pet_type, a.pet_name, a.pet_breed) = 1),
version AS (
  SELECT * FROM daily QUALIFY a IS DISTINCT FROM lag(a) OVER (PARTITION BY customer_id ORDER BY valid_from))
SELECT customer_id, valid_from,
       (lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) - 1)::DATE AS valid_to, unnest(a)
FROM version
"""
