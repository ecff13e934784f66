"""Columnar-store tables: non-nullable columns, money as double, rows stored by key.

The table is recreated on every run. Rows are range-partitioned by the key and sorted within
each partition, so each written file covers one key range in order, which is the layout a
sorted columnar table wants; no single task sorts the whole mart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.sinks.target import Target
from tallyhouse.tables import save_counted


def conform_columnar(df: DataFrame) -> DataFrame:
    """NULL numbers become 0 and NULL text ''; decimals become double."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        dtype = f.dataType
        if isinstance(dtype, T.DecimalType):
            c, dtype = c.cast("double"), T.DoubleType()
        if isinstance(dtype, T.StringType):
            c = F.coalesce(c, F.lit(""))
        elif isinstance(dtype, T.NumericType):
            c = F.coalesce(c, F.lit(0).cast(dtype))
        cols.append(c.alias(f.name))
    return df.select(cols)


def write_columnar(df: DataFrame, key: Sequence[str], target: Target) -> int:
    """Recreate the target table with the conformed rows, stored in key order; returns their number.

    A store whose tables declare their sort key takes it from an option such as
    ``createTableOptions="ENGINE = MergeTree() ORDER BY ({key})"``, where ``{key}`` becomes the
    key columns.
    """
    laid = conform_columnar(df).repartitionByRange(*key).sortWithinPartitions(*key)
    options = {k: v.replace("{key}", ", ".join(key)) for k, v in target.options.items()}
    return save_counted(laid, lambda writer: writer.mode("overwrite").format(target.format).options(
        **options).save(target.path))
