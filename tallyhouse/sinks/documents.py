"""Document collections: one flat JSON document per mart row, the collection replaced.

NULL fields are written as JSON null rather than omitted, numbers stay JSON numbers, and no
generated id is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sinks.target import Target
from tallyhouse.tables import save_counted

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def documents(df: DataFrame, key: str) -> DataFrame:
    """(key, document) with the whole row as a flat JSON object."""
    return df.select(
        F.col(key), F.to_json(F.struct(*[F.col(c) for c in df.columns]), _JSON_OPTIONS).alias("document")
    )


def write_documents(df: DataFrame, target: Target) -> int:
    """Replace the collection with one document per row; returns their number."""
    def save(writer: DataFrameWriter) -> None:
        if target.is_files:
            writer.mode("overwrite").options(**_JSON_OPTIONS).json(target.path)
        else:
            writer.format(target.format).options(**target.options).mode("overwrite").save()

    return save_counted(df, save)


def read_documents(spark: SparkSession, target: Target, key: str) -> DataFrame:
    """The stored documents as (key, document text)."""
    lines = spark.read.text(target.path)
    return lines.select(
        F.get_json_object("value", f"$.{key}").cast("bigint").alias(key),
        F.col("value").alias("document"),
    )
