"""Tables that change together, as numbered versions of one folder.

A version is a small file that lists the folders each table consists of. Writers put new data into
new folders and then publish the next version; until then, and if they stop midway, readers see
the version before it. Folders can be shared between versions, so a table grows by naming one
more folder. Nothing is deleted here: ``unused_folders`` says what no recent version needs.

One writer at a time is expected. A version that someone else published in between is refused.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Version:
    """The folders of every table, and the batches that they hold."""

    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    batches: list[str] = field(default_factory=list)

    def following(self, tables: dict[str, list[str]], batch: str | None = None) -> Version:
        """The next version: with ``tables`` in place of those of the same names."""
        return replace(self, number=self.number + 1, tables=self.tables | tables,
                       batches=self.batches + ([batch] if batch else []))


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and a function that makes its paths."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def versions(spark: SparkSession, root: str) -> list[int]:
    """The numbers of all published versions, in order."""
    files, path = file_system(spark, root)
    folder = path(f"{root}/versions")
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return sorted(int(name.removesuffix(".json")) for name in names if name[0].isdigit())


def load(spark: SparkSession, root: str, number: int | None = None) -> Version:
    """One version, by default the latest; an unused ``root`` has version 0 without tables."""
    if number is None:
        number = max(versions(spark, root), default=0)
    if not number:
        return Version()
    return Version(**json.loads(spark.read.text(f"{root}/versions/{number}.json", wholetext=True).first()[0]))


def publish(spark: SparkSession, root: str, version: Version) -> Version:
    """Make ``version`` the latest. The file gets its name when it is complete."""
    files, path = file_system(spark, root)
    draft, final = path(f"{root}/versions/_{uuid.uuid4().hex}"), path(f"{root}/versions/{version.number}.json")
    out = files.create(draft, False)
    out.write(json.dumps(asdict(version)).encode())
    out.close()
    if files.exists(final) or not files.rename(draft, final):
        raise RuntimeError(f"version {version.number} of {root} was published by another writer")
    return version


def read(spark: SparkSession, version: Version, name: str) -> DataFrame:
    return spark.read.parquet(*version.tables[name])


def new_folder(root: str) -> str:
    """A folder for the data of a version to come."""
    return f"{root}/data/{uuid.uuid4().hex}"


def unused_folders(spark: SparkSession, root: str, keep: int = 2) -> list[str]:
    """Folders under ``root`` that none of the last ``keep`` versions names. They may be deleted
    when no reader of an older version and no writer is at work."""
    files, path = file_system(spark, root)
    used = {folder for number in versions(spark, root)[-keep:]
            for folders in load(spark, root, number).tables.values() for folder in folders}
    data = path(f"{root}/data")
    if not files.exists(data):
        return []
    drafts = [f"{root}/data/{status.getPath().getName()}" for status in files.listStatus(data)]
    tables = [f"{draft}/{status.getPath().getName()}" for draft in drafts for status in files.listStatus(path(draft))]
    return sorted(set(tables) - used)
