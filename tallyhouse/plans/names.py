"""One spelling for every name in the export.

The same store, city or brand arrives as ``Acme``, ``ACME`` and ``acme ``, and each spelling would
become a row of its own in the models. Spellings that differ only in outer spaces and in the case
of A to Z are one name here, and the most used of them becomes the standard. NULL and empty fields hold
no name and stay as they are.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import fresh_folder
from tallyhouse.tables import read_table

# The columns that share one list of names.
NAME_COLUMNS = {
    "country": ["customer_country", "seller_country", "store_country", "supplier_country"],
    "city": ["store_city", "supplier_city"],
    "store": ["store_name"],
    "supplier": ["supplier_name"],
    "product_category": ["product_category"],
    "pet_category": ["pet_category"],
    "brand": ["product_brand"],
}


def standard_names(records: DataFrame) -> DataFrame:
    """Every spelling of every list with its uses and its standard: the most used spelling of the same
    name, of equals the first in byte order."""
    fields = F.array(*[F.struct(F.lit(name).alias("list_name"), F.col(column).alias("spelling"))
                       for name, columns in NAME_COLUMNS.items() for column in columns])
    uses = records.select(F.inline(fields)).where("spelling <> ''").groupBy("list_name", "spelling").agg(
        F.count(F.lit(1)).alias("uses"))
    name = F.translate(F.trim("spelling"), ascii_uppercase, ascii_lowercase)
    best = F.min(F.struct((-F.col("uses")).alias("less"), "spelling"))
    named = uses.withColumn("name", name)
    standards = named.groupBy("list_name", "name").agg(best["spelling"].alias("standard_name"))
    return named.join(standards, ["list_name", "name"]).select("list_name", "spelling", "uses", "standard_name")


def with_standard_names(records: DataFrame, names: DataFrame) -> DataFrame:
    """``records`` with the standards of ``names`` in place of other spellings.

    Only spellings that change are joined. Pass a stored table, so that Spark knows whether it is
    small enough to broadcast.
    """
    changes = names.where("spelling <> standard_name")
    renamed = records
    for name, columns in NAME_COLUMNS.items():
        of_list = changes.where(F.col("list_name") == name).select(
            F.col("spelling").alias("__spelling"), F.col("standard_name").alias("__standard"))
        for column in columns:
            renamed = renamed.join(of_list, F.col(column) == F.col("__spelling"), "left").withColumn(
                column, F.coalesce("__standard", column)).drop("__spelling", "__standard")
    return renamed


def clean_names(spark: SparkSession, records: DataFrame, out: str) -> DataFrame:
    """Write the lists of names to ``<out>/names`` and the cleaned records to ``<out>/records``;
    returns the lists."""
    standard_names(records).write.parquet(f"{out}/names")
    names = spark.read.parquet(f"{out}/names")
    with_standard_names(records, names).write.parquet(f"{out}/records")
    return names


def name_cleanup_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_names(spark, read_table(spark, folder, "pet_sale_csv"), fresh_folder(spark, "names"))


# DuckDB statement of the same lists over the text export.
NAME_CLEANUP_SQL = f"""
WITH field AS ({" UNION ALL ".join(f"SELECT '{name}' AS list_name, {column} AS spelling FROM pet_sale_csv"
                                   for name, columns in NAME_COLUMNS.items() for column in columns)}),
used AS (SELECT list_name, spelling, count(*) AS uses FROM field WHERE spelling <> '' GROUP BY list_name, spelling)
SELECT *, first_value(spelling) OVER (
    PARTITION BY list_name, translate(trim(spelling, ' '), '{ascii_uppercase}', '{ascii_lowercase}')
    ORDER BY uses DESC, spelling) AS standard_name
FROM used"""
