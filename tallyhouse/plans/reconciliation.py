"""Where revenue is lost between the export and the two warehouse models.

The star and the snowflake leave out different sales. Per store name, this report sets the
exported revenue against what reaches each fact, and says how much each rule leaves out. A
sale that breaks several rules counts under each. One pass over eight columns, combined
before the shuffle, so a store with very many sales costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions import nonblank, strict_cast
from tallyhouse.tables import read_table


def model_reconciliation(raw: DataFrame) -> DataFrame:
    """Per store name as written: rows and revenue exported, kept and left out by each model."""
    price = strict_cast("sale_total_price", T.DecimalType(10, 2), "sale_total_price")
    no_store = F.col("store_name").isNull() | F.col("store_city").isNull()
    no_supplier = F.col("supplier_name").isNull() | F.col("supplier_email").isNull()
    missing = {name: ~nonblank(column) for name, column in [
        ("snow_no_customer", "sale_customer_id"), ("snow_no_seller", "sale_seller_id"),
        ("snow_no_product", "sale_product_id"), ("snow_no_date", "sale_date")]}
    star = ~(no_store | no_supplier)
    snow = ~(missing["snow_no_customer"] | missing["snow_no_seller"]
             | missing["snow_no_product"] | missing["snow_no_date"])

    def revenue(rows: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(rows, price)), F.lit(0)).cast("decimal(20,2)").alias(name)

    return raw.groupBy("store_name").agg(
        F.count(F.lit(1)).alias("staged_rows"), revenue(F.lit(True), "staged_revenue"),
        F.count_if(star).alias("star_rows"), revenue(star, "star_revenue"),
        revenue(no_store, "star_no_store"), revenue(no_supplier, "star_no_supplier"),
        F.count_if(snow).alias("snow_rows"), revenue(snow, "snow_revenue"),
        *(revenue(rows, name) for name, rows in missing.items()))


def model_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return model_reconciliation(read_table(spark, folder, "pet_sale_csv"))


def _revenue_sql(rows: str, name: str) -> str:
    return f"coalesce(sum(price) FILTER (WHERE {rows}), 0)::DECIMAL(20,2) AS {name}"


_STAR = "store_name IS NOT NULL AND store_city IS NOT NULL AND supplier_name IS NOT NULL AND supplier_email IS NOT NULL"
_SNOW = "sale_customer_id <> '' AND sale_seller_id <> '' AND sale_product_id <> '' AND sale_date <> ''"

# DuckDB statement of the same report over the text staging.
MODEL_RECONCILIATION_SQL = f"""
SELECT store_name, count(*)::BIGINT AS staged_rows, {_revenue_sql('true', 'staged_revenue')},
       (count(*) FILTER (WHERE {_STAR}))::BIGINT AS star_rows, {_revenue_sql(_STAR, 'star_revenue')},
       {_revenue_sql('store_name IS NULL OR store_city IS NULL', 'star_no_store')},
       {_revenue_sql('supplier_name IS NULL OR supplier_email IS NULL', 'star_no_supplier')},
       (count(*) FILTER (WHERE {_SNOW}))::BIGINT AS snow_rows, {_revenue_sql(_SNOW, 'snow_revenue')},
       {_revenue_sql("coalesce(sale_customer_id, '') = ''", 'snow_no_customer')},
       {_revenue_sql("coalesce(sale_seller_id, '') = ''", 'snow_no_seller')},
       {_revenue_sql("coalesce(sale_product_id, '') = ''", 'snow_no_product')},
       {_revenue_sql("coalesce(sale_date, '') = ''", 'snow_no_date')}
FROM (SELECT *, nullif(sale_total_price, '')::DECIMAL(10,2) AS price FROM pet_sale_csv)
GROUP BY store_name"""
