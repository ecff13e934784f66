"""Continuous ingest of arriving export CSV files into text staging, exactly once.

The file source remembers in its checkpoint which files each micro-batch took, and the
Parquet sink records committed batches in its own log, so after a stop and restart every
record is in staging exactly once: files are never re-read and a batch interrupted before
its commit is redone without leaving partial output behind.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.schemas import text_staging_schema
from tallyhouse.sources.csv import csv_options


def start_csv_ingest(
    spark: SparkSession,
    source: str,
    staging_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start streaming files under ``source`` (a folder or glob) into ``staging_path``.

    With ``available_now`` the query takes every file present, in batches, and stops;
    otherwise it keeps watching and processes new files as they arrive.
    """
    reader = spark.readStream.schema(text_staging_schema()).options(**csv_options())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.csv(source)
    writer = (
        stream.writeStream.format("parquet")
        .option("path", staging_path)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
