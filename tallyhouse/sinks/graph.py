"""Graph nodes and relationships, merged on their keys.

Merge semantics: a node whose key is written again is updated, never duplicated, and nodes
of earlier runs whose key is absent stay; the same holds for relationships, whose key is their
kind and both ends. The file-backed store keeps one log of runs (``run_log``) per label or kind.
A run that is repeated under its own number replaces its folder, so a job stopped after a write
and started again stores nothing twice.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import cast_decimals_to_double
from tallyhouse.sinks import run_log
from tallyhouse.sinks.target import Target
from tallyhouse.tables import save_counted


def node_rows(df: DataFrame, label: str) -> DataFrame:
    """The node properties of each row (decimals as double) with its label."""
    props = cast_decimals_to_double(df)
    return props.select(F.lit(label).alias("label"), *props.columns)


def merge_nodes(df: DataFrame, label: str, key: Sequence[str], target: Target, run: int | None = None) -> int:
    """Merge one node per row into the graph on ``key``; returns the number of nodes written.

    ``run`` numbers the run, later runs higher; by default it is the time.
    """
    if not target.is_files:
        return save_counted(cast_decimals_to_double(df), lambda writer: writer.format(target.format).options(
            **target.options).mode("overwrite").option("labels", f":{label}").option(
            "node.keys", ",".join(key)).save())
    return _log_run(node_rows(df, label), target, label, run)


def _folder(target: Target, name: str) -> str:
    return f"{target.path.rstrip('/')}/{name}"


def _log_run(df: DataFrame, target: Target, name: str, run: int | None) -> int:
    path = run_log.run_folder(_folder(target, name), run or time.time_ns())
    return save_counted(df, lambda writer: writer.mode("overwrite").format(target.format).save(path))


def read_nodes(spark: SparkSession, target: Target, label: str, key: Sequence[str]) -> DataFrame:
    """The current nodes of one label: per key, the node written last."""
    return run_log.read_latest(spark, _folder(target, label), target.format, key)


def compact_nodes(spark: SparkSession, target: Target, label: str, key: Sequence[str]) -> None:
    """Store the current nodes of one label in one place (see ``run_log``)."""
    run_log.compact(spark, _folder(target, label), target.format, key)


@dataclass(frozen=True)
class Relationship:
    """A kind of relationship: the labels of its ends and the columns that hold their keys."""

    kind: str
    source: str
    source_key: str
    target: str
    target_key: str

    @property
    def key(self) -> list[str]:
        return [self.source_key, self.target_key]


def merge_relationships(df: DataFrame, link: Relationship, target: Target, run: int | None = None) -> int:
    """Merge one relationship per row into the graph; returns the number written.

    ``df`` holds the keys of both ends, named as in ``link``, and the properties. Its nodes have
    to be there already.
    """
    rows = cast_decimals_to_double(df)
    if target.is_files:
        return _log_run(rows, target, link.kind, run)
    ends = {}
    for end, label, key in (("source", link.source, link.source_key), ("target", link.target, link.target_key)):
        ends |= {f"relationship.{end}.labels": f":{label}", f"relationship.{end}.node.keys": key,
                 f"relationship.{end}.save.mode": "Match"}
    return save_counted(rows, lambda writer: writer.format(target.format).options(**target.options, **ends).option(
        "relationship", link.kind).option("relationship.save.strategy", "keys").mode("overwrite").save())


def read_relationships(spark: SparkSession, target: Target, link: Relationship) -> DataFrame:
    """The current relationships of one kind: per pair of nodes, the one written last."""
    return run_log.read_latest(spark, _folder(target, link.kind), target.format, link.key)
