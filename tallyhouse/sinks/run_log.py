"""Rows merged on their key by many runs, stored as files.

Every run writes a folder of its own, ``run=<number>``. The current rows are, per key, those of
the latest run that has completed. ``compact`` writes them once more into one place and publishes
that with a small pointer file; from then on readers take these rows and the runs that came later,
so reading doesn't slow down with the number of runs. If it stops midway, readers see no change.

Nothing is deleted here. ``unused_folders`` lists what no reader needs any more; once these are
deleted, the store is as large as one copy of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import versions
from tallyhouse.operators import one_row_per_key


def run_folder(path: str, run: int) -> str:
    return f"{path.rstrip('/')}/run={run}"


def _pointer(path: str) -> str:
    """Spark skips names that begin with an underscore when it reads ``path`` as a table."""
    return f"{path.rstrip('/')}/_compacted"


def completed_runs(spark: SparkSession, path: str) -> list[str]:
    """The names of the run folders whose write has completed."""
    files, make = versions.file_system(spark, path)
    if not files.exists(make(path)):
        return []
    names = [status.getPath().getName() for status in files.listStatus(make(path))]
    return sorted(n for n in names if n.startswith("run=") and files.exists(make(f"{path.rstrip('/')}/{n}/_SUCCESS")))


def _latest(spark: SparkSession, path: str, form: str, key: Sequence[str], version: versions.Version,
            runs: Sequence[str]) -> DataFrame:
    later = [f"{path.rstrip('/')}/{run}" for run in runs if run not in version.batches]
    parts = [spark.read.format(form).load(folders, **options) for folders, options in (
        (version.tables.get("rows", []), {}), (later, {"basePath": path})) if folders]
    if not parts:
        raise FileNotFoundError(f"no run has completed in {path}")
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [part.withColumn("run", F.col("run").cast("bigint")) for part in parts])
    return one_row_per_key(rows, list(key), [F.col("run").desc()])


def read_latest(spark: SparkSession, path: str, form: str, key: Sequence[str]) -> DataFrame:
    """Per ``key``, the row written by the latest completed run."""
    version = versions.load(spark, _pointer(path))
    return _latest(spark, path, form, key, version, completed_runs(spark, path)).drop("run")


def compact(spark: SparkSession, path: str, form: str, key: Sequence[str]) -> None:
    """Store the current rows in one place. A run that is repeated under its own number
    afterwards has to write the same rows as before."""
    pointer = _pointer(path)
    version, runs = versions.load(spark, pointer), completed_runs(spark, path)
    if set(runs) <= set(version.batches):
        return
    folder = f"{versions.new_folder(pointer)}/rows"
    _latest(spark, path, form, key, version, runs).write.format(form).save(folder)
    versions.publish(spark, pointer, replace(version.following({"rows": [folder]}), batches=runs))


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders whose rows are stored elsewhere by now. They may be deleted when nobody is reading."""
    pointer = _pointer(path)
    merged = set(versions.load(spark, pointer).batches)
    runs = [f"{path.rstrip('/')}/{run}" for run in completed_runs(spark, path) if run in merged]
    return runs + versions.unused_folders(spark, pointer, keep=1)
