"""What the corpus operators share: reading a table and telling rows apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint_root
from tallyhouse.tables import read_table


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def text_key(text: str = "text") -> Column:
    """A checksum that tells rows which repeat an id apart by their texts."""
    return F.crc32(F.coalesce(F.col(text), F.lit("")))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps and lost
    executors read it instead of computing it again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def without_rows(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id and text are listed in ``gone`` (doc_id, text_key)."""
    gone = gone.select(F.col("doc_id").alias("_gone_id"), F.col("text_key").alias("_gone_key"))
    return docs.join(gone, (F.col("doc_id") == gone["_gone_id"]) & (text_key() == gone["_gone_key"]), "left_anti")
