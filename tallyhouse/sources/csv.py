"""Export CSV files into text or typed staging.

The files are comma-separated with one header line each and bind to the fixed 50-column
schema by position. An unquoted empty field is NULL and a quoted empty field is the empty
string; quotes inside a field are doubled and a quoted field may span lines. Spark's reader
keeps these four cases apart with ``multiLine`` on, ``"`` as the escape and a NULL marker
that never occurs in the data (so that only a truly empty unquoted field becomes NULL).

Spark reads a file with records that span lines in one task, which suits exports of many files.
``large_files=True`` has each file read by many tasks (``csv_ranges``), and ``multi_line=False`` does so
at less cost when a source is known to keep every record on one line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import strict_cast
from tallyhouse.schemas import EXPORT_COLUMNS, column_type, text_staging_schema
from tallyhouse.sources.csv_ranges import read_records

# Marker for NULL that never occurs in an export; unquoted empty fields still read as NULL.
_NEVER = "\u0001"


def csv_options(multi_line: bool = True) -> dict[str, str]:
    """Reader options that keep NULL, '' , doubled quotes and quoted line breaks intact."""
    return {
        "header": "true",
        "multiLine": "true" if multi_line else "false",
        "quote": '"',
        "escape": '"',
        "nullValue": _NEVER,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
        "enforceSchema": "true",
    }


def read_text_staging(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = True,
                      large_files: bool = False) -> DataFrame:
    """All export files as text staging: 50 string columns, headers skipped."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if large_files:
        fields = F.from_csv("record", text_staging_schema().simpleString()[len("struct<"):-1].replace(":", " "), csv_options())
        return read_records(spark, paths).select(fields.alias("row")).select("row.*")
    return spark.read.schema(text_staging_schema()).options(**csv_options(multi_line)).csv(paths)


def type_staging(text: DataFrame) -> DataFrame:
    """Text staging typed to the staging schema; a non-blank number that does not fit fails.

    Blank numeric fields become NULL. Text columns, dates included, stay as written.
    """
    out = []
    for c in EXPORT_COLUMNS:
        dtype = column_type(c)
        if dtype.simpleString() == "string":
            out.append(F.col(c))
        else:
            out.append(strict_cast(c, dtype, c).alias(c))
    return text.select(out)


def read_typed_staging(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = True,
                       large_files: bool = False) -> DataFrame:
    """All export files as typed staging, validating every numeric field."""
    return type_staging(read_text_staging(spark, paths, multi_line, large_files))


def append_staging(df: DataFrame, target: str) -> None:
    """Append rows to a staging table folder; a failed job leaves the table as it was."""
    df.write.mode("append").parquet(target)
