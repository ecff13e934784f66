"""Key-value output: one string hash per mart row and one ordered key list per report.

Hashes live at '<report>:<id>' and every field is a string: integers in plain digits, money
with two decimals and averages with six, never in exponent form, and NULL as ''. Hashes are
upserts: keys that left the report are not deleted. Each report's key list is deleted and
rebuilt in rank order (calendar order for the monthly report).

Hashes and lists can be sent from the workers to a store: a client factory is called once per
partition and rows are sent in pipelined batches. Without a client, hashes are kept in a log of runs
(``run_log``), where a run repeated under its own number replaces its folder, and lists as
(list, position, key) rows, partitioned by list; a rebuild overwrites only the lists it writes.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions import period_id, plain_decimal_text, record_key, string_fields
from tallyhouse.operators import add_positions
from tallyhouse.sinks import run_log
from tallyhouse.sinks.target import Target

# Decimal places of the string form of double columns; other doubles are money (2 places).
DOUBLE_SCALES = {"avg_order_value": 6, "avg_product_price": 6, "avg_rating": 1, "rating": 1}


@dataclass(frozen=True)
class Report:
    """A mart's key-value identity: list name, id expression and list order."""

    name: str
    id_expr: Callable[[], Column]
    order: Sequence[str]


REPORTS = {
    "report_products_sales": Report("report_products_sales", lambda: F.col("product_id"), ["sales_rank", "product_id"]),
    "report_customers_sales": Report("report_customers_sales", lambda: F.col("customer_id"), ["customer_rank", "customer_id"]),
    "report_time_sales": Report("report_time_sales", lambda: period_id("year", "month"), ["year", "month"]),
    "report_stores_sales": Report("report_stores_sales", lambda: F.col("store_id"), ["store_rank", "store_id"]),
    "report_suppliers_sales": Report("report_suppliers_sales", lambda: F.col("supplier_id"), ["supplier_rank", "supplier_id"]),
    "report_product_quality": Report("report_product_quality", lambda: F.col("product_id"), ["quality_rank", "product_id"]),
}


def _as_text(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, T.DoubleType | T.FloatType):
        return F.when(c.isNotNull(), plain_decimal_text(c, DOUBLE_SCALES.get(name, 2)))
    return c.cast("string")


def hash_rows(mart: DataFrame, report: Report) -> DataFrame:
    """(hash_key, fields) per mart row; the monthly report also carries ``period_id``."""
    values: dict[str, Column] = {f.name: _as_text(f.name, f.dataType) for f in mart.schema.fields}
    if report.name == "report_time_sales":
        values["period_id"] = period_id("year", "month")
    return mart.select(
        record_key(report.name, report.id_expr()).alias("hash_key"),
        string_fields(values).alias("fields"),
    )


def write_hashes_with_client(
    hashes: DataFrame, client_factory: Callable[[], object], batch_size: int = 500
) -> None:
    """HSET every hash from the workers in pipelined batches.

    ``client_factory`` returns an object with ``pipeline()``, whose result offers
    ``delete(key)``, ``hset(key, mapping=...)`` and ``execute()`` (a Redis-protocol client).
    """

    def send(rows):
        client = client_factory()
        pipe = client.pipeline()
        pending = 0
        for row in rows:
            pipe.delete(row["hash_key"])
            pipe.hset(row["hash_key"], mapping=dict(row["fields"]))
            pending += 1
            if pending >= batch_size:
                pipe.execute()
                pending = 0
        if pending:
            pipe.execute()

    hashes.foreachPartition(send)


def write_hashes(hashes: DataFrame, target: Target, run: int | None = None) -> int:
    """Upsert hashes into the file-backed store; returns the number of the run.

    ``run`` numbers the run, later runs higher; by default it is the time.
    """
    run = run or time.time_ns()
    hashes.write.mode("overwrite").format(target.format).save(run_log.run_folder(target.path, run))
    return run


def read_hashes(spark: SparkSession, target: Target, run: int | None = None) -> DataFrame:
    """The current hashes: per key, the value written last. With ``run``, those it wrote."""
    if run is not None:
        return spark.read.format(target.format).load(run_log.run_folder(target.path, run))
    return run_log.read_latest(spark, target.path, target.format, ["hash_key"])


def compact_hashes(spark: SparkSession, target: Target) -> None:
    """Store the current hashes in one place (see ``run_log``)."""
    run_log.compact(spark, target.path, target.format, ["hash_key"])


def index_rows(marts: Mapping[str, DataFrame]) -> DataFrame:
    """(list_key, position, hash_key) for every report list, positions 0.. without gaps.

    All lists are positioned in one distributed sort on (list, order columns); a list's
    first global position, one row per list, is then subtracted.
    """
    parts = []
    for name, mart in marts.items():
        report = REPORTS[name]
        o1, o2 = report.order
        parts.append(mart.select(
            F.lit(name).alias("list_key"),
            F.col(o1).cast("bigint").alias("__o1"),
            F.col(o2).cast("bigint").alias("__o2"),
            record_key(name, report.id_expr()).alias("hash_key"),
        ))
    entries = parts[0]
    for p in parts[1:]:
        entries = entries.unionByName(p)
    order = [F.col("list_key").asc(), F.col("__o1").asc_nulls_last(), F.col("__o2").asc_nulls_last()]
    placed = add_positions(entries, order, "__pos")
    # One row per report list: a broadcast of a fixed, small size.
    starts = placed.groupBy("list_key").agg(F.min("__pos").alias("__start"))
    return placed.join(F.broadcast(starts), "list_key").select(
        "list_key", (F.col("__pos") - F.col("__start")).cast("bigint").alias("position"), "hash_key"
    )


def write_index(index: DataFrame, target: Target, lists: Sequence[str] = tuple(REPORTS)) -> None:
    """Delete and rebuild the named lists; a list without rows in ``index`` becomes empty.

    Rows are range-partitioned on (list, position), so a long list is written by many
    tasks, each holding one contiguous run of positions. Every list starts with a head row
    at position -1, which replaces what an emptied list held before.
    """
    heads = index.sparkSession.createDataFrame(
        [(name, -1, None) for name in lists], "list_key string, position bigint, hash_key string")
    (index.unionByName(heads).repartitionByRange("list_key", "position")
     .sortWithinPartitions("list_key", "position")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("list_key").format(target.format).save(target.path))


def write_index_with_client(
    index: DataFrame, client_factory: Callable[[], object], lists: Sequence[str] = tuple(REPORTS), batch_size: int = 500
) -> None:
    """Rebuild the named lists in a store, sent from the workers in any order.

    The store keeps each list as a sorted set, with positions as scores, so a task that is sent
    twice changes nothing. Entries go into new sets, which replace the old ones together when all
    are complete; a list without rows in ``index`` is removed. A key that is in a list twice keeps its
    first position. ``client_factory`` returns a Redis-protocol client.
    """
    draft = uuid.uuid4().hex

    def send(rows):
        pipe = client_factory().pipeline()
        pending = 0
        for row in rows:
            pipe.zadd(f"{row['list_key']}:{draft}", {row["hash_key"]: row["position"]}, lt=True)
            pending += 1
            if pending >= batch_size:
                pipe.execute()
                pending = 0
        if pending:
            pipe.execute()

    index.foreachPartition(send)
    client = client_factory()
    switch = client.pipeline()
    for name in lists:
        if client.exists(f"{name}:{draft}"):
            switch.rename(f"{name}:{draft}", name)
        else:
            switch.delete(name)
    switch.execute()


def read_index(spark: SparkSession, target: Target) -> DataFrame:
    return spark.read.format(target.format).load(target.path).where("position >= 0").select(
        "list_key", "position", "hash_key")
