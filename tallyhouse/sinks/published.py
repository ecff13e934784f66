"""Replacing stored tables without a gap.

A plain overwrite deletes the old files before it writes the new ones, so readers may find nothing, or
half of it, and a write that fails leaves nothing behind. Here the new tables are written beside the
old ones and become current together, by one small pointer file (``tallyhouse.versions``). Old files
stay until somebody deletes what ``versions.unused_folders`` lists.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import versions
from tallyhouse.sinks.target import Target


def replace_tables(
    spark: SparkSession, root: str, write: Callable[[Target], dict[str, int]], form: str = "parquet"
) -> dict[str, int]:
    """Run ``write`` on a new place and make the tables it names current; returns its result.

    ``write`` gets a target whose children are the tables, as all report writers expect it, and
    returns the rows of each table by name.
    """
    before = versions.load(spark, root)
    target = Target(versions.new_folder(root), form)
    counts = write(target)
    versions.publish(spark, root, before.following({name: [target.child(name).path] for name in counts}))
    return counts


def read_published(spark: SparkSession, root: str, name: str, form: str = "parquet") -> DataFrame:
    """The current rows of one table; later replacements don't disturb who is reading."""
    return spark.read.format(form).load(versions.load(spark, root).tables[name])
