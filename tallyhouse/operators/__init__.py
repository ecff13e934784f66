"""Relational building blocks that Spark lacks as a single call."""

from tallyhouse.operators.ordinal import (
    add_positions,
    add_weighted_offsets,
    count_before,
    join_by_value,
    materialize,
    number_rows,
    rank_by,
)
from tallyhouse.operators.survivor import one_row_per_key

__all__ = [
    "add_positions", "add_weighted_offsets", "count_before", "join_by_value", "materialize", "number_rows",
    "one_row_per_key", "rank_by",
]
