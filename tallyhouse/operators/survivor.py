"""One whole row per key, chosen by a deterministic order.

A row-number window filtered to 1 is planned with a partial group limit before the
shuffle, so each map task forwards at most one row per key: a key that holds a large share
of the rows does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep, for every key (NULL being a key of its own), the first row in ``order``.

    The row is kept whole; columns are never mixed across rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
