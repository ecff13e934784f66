"""Column expressions shared by the models, marts and sinks."""

from tallyhouse.functions.scalar import (
    blank_to_null,
    cast_decimals_to_double,
    date_key,
    nonblank,
    nulls_last_key,
    parse_mdy,
    parse_mdy_strict,
    period_id,
    plain_decimal_text,
    record_key,
    strict_cast,
    string_fields,
)

__all__ = [
    "blank_to_null",
    "cast_decimals_to_double",
    "date_key",
    "nonblank",
    "nulls_last_key",
    "parse_mdy",
    "parse_mdy_strict",
    "period_id",
    "plain_decimal_text",
    "record_key",
    "strict_cast",
    "string_fields",
]
