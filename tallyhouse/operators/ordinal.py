"""Global positions, dense numbers and ranks without a single-partition window.

``Window.orderBy(...)`` with no partition moves the whole table into one task. Here the
table is instead range-sorted by Spark (balanced partitions chosen from a sample), tagged
with ``monotonically_increasing_id`` (partition index in the upper bits, position inside
the partition in the lower 33 bits) and checkpointed to the shared checkpoint folder, so
the tags can never change on recomputation. The only table that reaches the driver holds
one row per sorted partition; it comes back as a small table of starting offsets, and a row's
global position is its partition's offset plus its local position. Every table takes this
path, whatever its size.

Ranks with ties are computed over distinct measure values: count rows per value
(aggregated map-side, so a value held by a third of the rows costs nothing extra), take the
weighted running count over the sorted values, and join the rank back by value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint_root, fresh_folder

_SEQ, _PART, _OFFSET = "__seq", "__part", "__offset"
_PART_BITS = 33
_LOCAL_MASK = (1 << _PART_BITS) - 1

def materialize(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the shared folder.

    Used where one intermediate (such as a per-entity aggregate of the fact) feeds several
    consumers: they then read the stored rows instead of each re-reading the fact.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _sorted_and_tagged(df: DataFrame, order: Sequence[Column], keep: Sequence[str] = ("*",)) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.orderBy(*order).select(*keep, F.monotonically_increasing_id().alias(_SEQ)).checkpoint(eager=True)


def _with_offsets(tagged: DataFrame, weight: Column) -> DataFrame:
    """Add ``__offset``: the total ``weight`` of all earlier partitions."""
    totals = tagged.groupBy(_partition().alias(_PART)).agg(F.sum(weight).alias("w")).collect()
    offsets, running = [], 0
    for part, total in sorted(totals):
        offsets.append((part, running))
        running += int(total or 0)
    # One row per partition of the sorted table.
    table = tagged.sparkSession.createDataFrame(offsets, f"{_PART} bigint, {_OFFSET} bigint")
    return tagged.withColumn(_PART, _partition()).join(F.broadcast(table), _PART).drop(_PART)


def _partition() -> Column:
    return F.shiftright(F.col(_SEQ), _PART_BITS)


def add_positions(
    df: DataFrame, order: Sequence[Column], out: str, base: int = 0, keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Add ``out`` = base + 0-based place of the row in ``order`` (ties in arbitrary order).

    Columns that only the order needs are left out of the stored rows by naming the others in
    ``keep``.
    """
    local = F.col(_SEQ).bitwiseAND(F.lit(_LOCAL_MASK))
    return _with_offsets(_sorted_and_tagged(df, order, keep), F.lit(1)).withColumn(
        out, F.col(_OFFSET) + local + F.lit(base)).drop(_SEQ, _OFFSET)


def number_rows(df: DataFrame, order: Sequence[Column], out: str, keep: Sequence[str] = ("*",)) -> DataFrame:
    """Dense 1..n numbering of the rows in ``order``, as a bigint column ``out``."""
    return add_positions(df, order, out, 1, keep)


def add_weighted_offsets(df: DataFrame, order: Sequence[Column], weight: str, out: str) -> DataFrame:
    """Add ``out`` = total ``weight`` of all rows strictly before the row in ``order``.

    The running sum inside each sorted partition is a window over that partition alone, so no
    task holds more than one balanced range.
    """
    tagged = _with_offsets(_sorted_and_tagged(df, order), F.col(weight))
    inside = Window.partitionBy(_partition()).orderBy(_SEQ).rowsBetween(Window.unboundedPreceding, -1)
    running = F.coalesce(F.sum(weight).over(inside), F.lit(0)).cast("long")
    return tagged.withColumn(out, F.col(_OFFSET) + running).drop(_SEQ, _OFFSET)


def join_by_value(df: DataFrame, by: str, lookup: DataFrame) -> DataFrame:
    """Join ``lookup``, which holds one row per value of its column ``by``, to the rows of ``df``.

    NULL equals NULL. The lookup is written to the shared folder and read back, so that the
    planner knows its true size: a small one is broadcast, and the rows of ``df`` are then not
    shuffled by a column that may hold few distinct values.
    """
    path = fresh_folder(df.sparkSession, "lookup")
    lookup.withColumnRenamed(by, "__value").write.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    return df.join(stored, df[by].eqNullSafe(stored["__value"]), "inner").drop("__value")


def count_before(df: DataFrame, measure: str, order: Column, out: str) -> DataFrame:
    """Add ``out`` = the number of rows whose ``measure`` comes strictly earlier in ``order``."""
    counts = df.groupBy(measure).agg(F.count(F.lit(1)).alias("__n"))
    return join_by_value(df, measure, add_weighted_offsets(counts, [order], "__n", out).select(measure, out))


def rank_by(df: DataFrame, measure: str, out: str, descending: bool = True) -> DataFrame:
    """Add ``out`` = 1 + number of rows whose ``measure`` is strictly better; NULLs rank last.

    Equal values share a rank and leave a gap after them, as SQL ``rank()`` does.
    """
    order = F.col(measure).desc_nulls_last() if descending else F.col(measure).asc_nulls_last()
    return count_before(df, measure, order, out).withColumn(out, (F.col(out) + 1).cast("int"))
