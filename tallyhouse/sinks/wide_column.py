"""Wide-column tables keyed by the mart key.

The key is checked unique and non-NULL before anything is written, the table is emptied and
then filled. The file-backed layout mirrors the store's: one folder per partition-key value
(the year, for the monthly mart) with rows sorted by the clustering column inside it; rows
are range-partitioned on (partition, clustering) columns, so a large partition-key value
is written by several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.plans.checks import enforce, primary_key_violations
from tallyhouse.sinks.target import Target
from tallyhouse.tables import save_counted



def write_wide_column(
    df: DataFrame,
    key: Sequence[str],
    target: Target,
    partition_by: Sequence[str] | None = None,
    cluster_by: Sequence[str] = (),
) -> int:
    """Empty the table and write ``df``; fails before writing when the key is not a key.

    Returns the number of rows written.
    """
    enforce(primary_key_violations(df, list(key)), f"key {list(key)}")
    partition_by = list(partition_by or key)
    if target.is_files:
        laid = df.repartitionByRange(*partition_by, *cluster_by).sortWithinPartitions(
            *partition_by, *cluster_by
        )
        folders = partition_by if partition_by != list(key) else []
        return save_counted(laid, lambda writer: writer.mode("overwrite").format(target.format).options(
            **target.options).partitionBy(*folders).save(target.path))
    return save_counted(df, lambda writer: writer.format(target.format).options(**target.options).option(
        "confirm.truncate", "true").mode("overwrite").save())
