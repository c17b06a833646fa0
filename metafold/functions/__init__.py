"""Column functions and session predicates built from Spark expressions."""

from metafold.functions.predicates import (
    Condition,
    Term,
    all_of,
    any_of,
    eq,
    eq_int,
    exists,
    int_between,
    literal_seconds,
    session_flags,
    time_between,
    time_range,
)
from metafold.functions.values import (
    INTEGER_TEXT,
    column_name,
    epoch_to_hour,
    epoch_to_timestamp,
    integer_decimal,
    integer_value,
    is_integer_text,
    typed_value,
    underscore_keys,
    underscore_name,
)

__all__ = [
    "Condition",
    "Term",
    "all_of",
    "any_of",
    "eq",
    "eq_int",
    "exists",
    "int_between",
    "literal_seconds",
    "session_flags",
    "time_between",
    "time_range",
    "INTEGER_TEXT",
    "column_name",
    "epoch_to_hour",
    "epoch_to_timestamp",
    "integer_decimal",
    "integer_value",
    "is_integer_text",
    "typed_value",
    "underscore_keys",
    "underscore_name",
]
