"""Records of large CSV files, each file read by many tasks, with line breaks inside quotes.

A task that reads a range of a file can't tell whether the range begins inside a quoted field. But
quotes come in pairs, so the number of quotes before the range says it. One pass counts the quotes of
every range. A second pass joins lines to records: all within a range at once, and the one record that
may cross from a range into the next ones afterwards, from one piece per range.

Quotes have to be doubled inside quoted fields and absent elsewhere, as in every file that
spreadsheets and databases write. The header is the first line of a file.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Pieces of a record that crosses ranges: its begin, or what an earlier range has begun.
CONTINUED, BEGUN = 0, 1
RECORDS = "record string, file long, start long, piece int"


class RangeLines:
    """Lines of one file range that wait for the end of their record."""

    def __init__(self, file: int, start: int, inside: bool):
        self.file, self.start, self.inside = file, start, inside
        self.header = start == 0
        self.piece = CONTINUED if inside else BEGUN
        self.lines: list[str] = []
        self.records: list[tuple] = []

    def add(self, lines: pa.Array, odd: np.ndarray) -> pa.Array:
        """Take the next lines, with whether each has an odd number of quotes. Lines that are whole
        records come back; longer records go to ``records``."""
        if self.header and len(lines):
            self.header, lines, odd = False, lines.slice(1), odd[1:]
        after = (np.cumsum(odd) + self.inside) % 2 == 1
        before = after ^ odd
        for i in np.flatnonzero(before | odd).tolist():
            self.lines.append(lines[i].as_py())
            if not after[i]:
                self.end()
        if len(lines):
            self.inside = bool(after[-1])
        return lines.filter(pa.array(~before & ~odd))

    def end(self) -> None:
        """The waiting lines end here, as a record or as the end of one from an earlier range."""
        whole = self.piece == BEGUN
        self.records.append(("\n".join(self.lines), self.file, self.start, None if whole else CONTINUED))
        self.lines, self.piece = [], BEGUN

    def close(self) -> None:
        if self.lines:
            self.records.append(("\n".join(self.lines), self.file, self.start, self.piece))


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(records: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int32())
        columns = list(zip(*records)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          names=["record", "file", "start", "piece"])

    here = None
    for batch in batches:
        file, start, inside, odd = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("file", "start", "inside", "odd"))
        edges = [0, *(np.flatnonzero((np.diff(file) != 0) | (np.diff(start) != 0)) + 1).tolist(), len(file)]
        for a, b in zip(edges, edges[1:]):
            if a == b:
                continue
            if here is None or (here.file, here.start) != (file[a], start[a]):
                if here:
                    here.close()
                    yield rows(here.records)
                here = RangeLines(int(file[a]), int(start[a]), bool(inside[a]))
            alone = here.add(batch.column("value").slice(a, b - a), odd[a:b])
            nothing = pa.nulls(len(alone), pa.int64())
            yield pa.RecordBatch.from_arrays([alone.cast(pa.string()), nothing, nothing, nothing.cast(pa.int32())],
                                             names=["record", "file", "start", "piece"])
            yield rows(here.records)
            here.records = []
    if here:
        here.close()
        yield rows(here.records)


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One row per record of the files, as text, without the headers: column ``record``."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(list(paths), lineSep="\n").select(
        "value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        (quotes % 2 == 1).alias("odd"))
    counted = lines.groupBy("file", "start").agg(F.count_if("odd").alias("n"))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    inside = counted.withColumn("before", F.sum("n").over(earlier)).where("before % 2 = 1").select("file", "start")
    # Two numbers for each range that begins inside quotes. Lines stay in the order of their file.
    marked = lines.join(F.broadcast(inside.withColumn("inside", F.lit(True))), ["file", "start"], "left").select(
        "value", "file", "start", F.coalesce("inside", F.lit(False)).alias("inside"), "odd")
    found = marked.mapInArrow(_join_lines, RECORDS)

    in_file = Window.partitionBy("file").orderBy("start", "piece")
    crossing = found.where("piece IS NOT NULL").withColumn("number", F.sum("piece").over(in_file))
    joined = crossing.groupBy("file", "number").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("start", "piece", "record")))["record"], "\n").alias("record"))
    records = found.where("piece IS NULL").select("record").unionByName(joined.select("record"))
    return records.select(F.regexp_replace("record", "\r$", "").alias("record")).where("record != ''")
