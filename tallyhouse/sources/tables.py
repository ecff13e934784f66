"""Tables with a declared schema: created empty, then appended to with casting by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create (or recreate) an empty table with ``schema`` at ``path``."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns matched by name and cast to the declared types, in declared order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_to_table(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType) -> None:
    """Append ``df`` to the table at ``path``, never replacing what is there.

    The table must exist with the declared column names and types.
    """
    stored = spark.read.parquet(path).schema
    declared = [(f.name, f.dataType) for f in schema.fields]
    if [(f.name, f.dataType) for f in stored.fields] != declared:
        raise ValueError(f"table at {path} does not have the declared schema {schema.simpleString()}")
    conform(df, schema).write.mode("append").parquet(path)


def table_insert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append the star fact to a new, empty fact table and read the table back."""
    from tallyhouse.schemas import FACT_TABLE_SCHEMA
    from tallyhouse.session import fresh_folder
    from tallyhouse.tables import read_table

    path = fresh_folder(spark, "fact-table")
    create_table(spark, path, FACT_TABLE_SCHEMA)
    append_to_table(spark, read_table(spark, folder, "star_fact_sale"), path, FACT_TABLE_SCHEMA)
    return spark.read.parquet(path)


# DuckDB statement of the appended table: every fact row once, cast to the declared types.
TABLE_INSERT_SQL = """
SELECT sale_id::BIGINT AS sale_id, customer_id::INTEGER AS customer_id,
       seller_id::INTEGER AS seller_id, product_id::INTEGER AS product_id,
       store_id::INTEGER AS store_id, supplier_id::INTEGER AS supplier_id,
       date_id::INTEGER AS date_id, quantity::INTEGER AS quantity,
       total_price::DECIMAL(10,2) AS total_price
FROM star_fact_sale"""
