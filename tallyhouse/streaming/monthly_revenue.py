"""Running monthly revenue over typed staging read as a stream, late rows included.

The running totals per (year, month) live in the streaming state store and survive a
restart through the checkpoint. There is no watermark: a row that arrives late, however far
back its sale date lies, still counts in its own month. The state holds one entry per
calendar month, so it stays small however long the stream runs. Each micro-batch replaces
the result table with the complete totals, which makes a redone batch harmless. Where others read
the result while the stream runs, ``without_gap`` switches from one result to the next at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions import parse_mdy
from tallyhouse.sinks.published import read_published, replace_tables
from tallyhouse.tables import write_counted

TABLE = "monthly_revenue"


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue and rows per (year, month) of the parsed sale date; bad dates left out."""
    d = parse_mdy("sale_date")
    dated = sales.select(
        F.year(d).alias("year"), F.month(d).alias("month"), F.col("sale_total_price")
    ).where(F.col("year").isNotNull())
    return dated.groupBy("year", "month").agg(
        F.sum("sale_total_price").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )


def _result(totals: DataFrame) -> DataFrame:
    return totals.select(
        F.col("year").cast("int"), F.col("month").cast("int"),
        F.col("revenue").cast("double").alias("total_revenue"),
        F.col("orders").cast("bigint").alias("total_orders"),
    )


def start_monthly_revenue(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    result_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
    without_gap: bool = False,
) -> StreamingQuery:
    """Stream Parquet staging files under ``source`` into running totals at ``result_path``.

    The result is a plain Parquet folder or, with ``without_gap``, read with ``current_revenue``.
    """
    sales = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger))
        .parquet(source)
    )

    def publish(batch: DataFrame, _batch_id: int) -> None:
        if without_gap:
            replace_tables(spark, result_path, lambda target: {
                TABLE: write_counted(_result(batch), target.child(TABLE).path)})
        else:
            _result(batch).write.mode("overwrite").parquet(result_path)

    writer = (
        monthly_revenue(sales).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_revenue(spark: SparkSession, result_path: str) -> DataFrame:
    """The latest complete result of a stream that was started with ``without_gap``."""
    return read_published(spark, result_path, TABLE)
