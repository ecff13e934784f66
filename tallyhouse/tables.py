"""Reading the warehouse's stored tables from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Star:
    """The star warehouse: a sales fact and five dimensions the marts read."""

    fact: DataFrame
    customer: DataFrame
    product: DataFrame
    store: DataFrame
    supplier: DataFrame
    date: DataFrame


def read_star(spark: SparkSession, folder: str) -> Star:
    """The stored star tables of a warehouse folder (lazy scans)."""
    return Star(
        fact=read_table(spark, folder, "star_fact_sale"),
        customer=read_table(spark, folder, "star_customer"),
        product=read_table(spark, folder, "star_product"),
        store=read_table(spark, folder, "star_store"),
        supplier=read_table(spark, folder, "star_supplier"),
        date=read_table(spark, folder, "star_date"),
    )


def read_built_star(spark: SparkSession, folder: str) -> Star:
    """The star as the star build writes it: ``dim_*`` folders and ``fact_sales``."""
    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder.rstrip('/')}/{name}")

    return Star(fact=read("fact_sales"), customer=read("dim_customer"), product=read("dim_product"),
                store=read("dim_store"), supplier=read("dim_supplier"), date=read("dim_date"))


def save_counted(df: DataFrame, save: Callable[[DataFrameWriter], None]) -> int:
    """Write ``df`` as ``save`` says and return the rows written.

    The count is an observed metric of the write job itself, so it costs no second pass and
    needs no way to read the target back.
    """
    seen = Observation()
    save(df.observe(seen, F.count(F.lit(1)).alias("rows")).write)
    return int(seen.get["rows"])


def write_counted(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` as Parquet at ``path`` and return the rows written."""
    return save_counted(df, lambda writer: writer.mode(mode).parquet(path))
