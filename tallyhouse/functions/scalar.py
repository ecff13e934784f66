"""Scalar column expressions: blanks, strict and lenient parsing, keys and string shaping.

Everything here is a built-in Spark expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sale, release and expiry dates are month/day/four-digit-year text with one- or
# two-digit month and day, so '3/7/2022' and '03/07/2022' are the same day.
MDY_PATTERN = "M/d/yyyy"
# Months and days have one or two digits, years four.
MDY_DIGITS = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nonblank(c: str | Column) -> Column:
    """True when the value is present and not the empty string (no trimming)."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def blank_to_null(c: str | Column) -> Column:
    """The empty string becomes NULL; everything else is kept as written."""
    return F.nullif(_col(c), F.lit(""))


def parse_mdy(c: str | Column) -> Column:
    """Lenient month/day/year parse: anything that is not a real date becomes NULL."""
    c = _col(c)
    return F.when(c.rlike(MDY_DIGITS), F.try_to_date(c, MDY_PATTERN))


def parse_mdy_strict(c: str | Column, label: str) -> Column:
    """Strict month/day/year parse: blank gives NULL, a non-blank non-date fails the job."""
    c = _col(c)
    parsed = parse_mdy(c)
    return F.when(
        nonblank(c) & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"{label}: not a month/day/year date: "), c)),
    ).otherwise(parsed)


def exact_value(c: str | Column, dtype: T.DataType) -> Column:
    """The text read as ``dtype`` when it fits exactly, else NULL.

    Integers must parse without a fraction and fit the width; decimals must fit the
    precision without rounding. Surrounding spaces are accepted, as a SQL cast does.
    """
    c = _col(c)
    if isinstance(dtype, T.DecimalType):
        wide = c.try_cast(T.DecimalType(38, 18))
        narrow = wide.try_cast(dtype)
        return F.when(narrow == wide, narrow)
    return c.try_cast(dtype)


def strict_cast(c: str | Column, dtype: T.DataType, label: str) -> Column:
    """Blank text becomes NULL; a non-blank value that does not fit ``dtype`` fails the job."""
    c = _col(c)
    value = exact_value(c, dtype)
    return F.when(
        nonblank(c) & value.isNull(),
        F.raise_error(F.concat(F.lit(f"{label}: value does not fit {dtype.simpleString()}: "), c)),
    ).otherwise(value)


def date_key(d: str | Column) -> Column:
    """yyyyMMdd integer key of a date; NULL stays NULL."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def period_id(year: str | Column, month: str | Column) -> Column:
    """Unpadded '<year>_<month>' period id, e.g. '2021_3'; a missing part is left empty."""
    year, month = (F.coalesce(_col(c).cast("string"), F.lit("")) for c in (year, month))
    return F.concat(year, F.lit("_"), month)


def record_key(prefix: str, key: str | Column) -> Column:
    """'<prefix>:<key>' with the key in plain text."""
    return F.concat(F.lit(prefix + ":"), _col(key).cast("string"))


def plain_decimal_text(c: str | Column, scale: int | None = None) -> Column:
    """Number as plain decimal text with no exponent; ``scale`` fixes the decimals."""
    c = _col(c)
    if scale is None:
        return c.cast("string")
    return F.format_string(f"%.{scale}f", c)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Every decimal column becomes a double; other columns are untouched."""
    return df.select([
        F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, T.DecimalType)
        else F.col(f.name)
        for f in df.schema.fields
    ])


def string_fields(values: Mapping[str, Column]) -> Column:
    """A map of field name to string value, NULL written as ''."""
    parts: list[Column] = []
    for name, value in values.items():
        parts += [F.lit(name), F.coalesce(value.cast("string"), F.lit(""))]
    return F.create_map(*parts)


def nulls_last_key(cols: Iterable[str | Column], descending: bool = False) -> list[Column]:
    """Sort expressions that put NULLs after every value."""
    out = []
    for c in cols:
        c = _col(c)
        out.append(c.desc_nulls_last() if descending else c.asc_nulls_last())
    return out
