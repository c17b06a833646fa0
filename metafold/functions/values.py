"""Column functions for meta values, which always arrive as text.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never fails on a bad value: text that is not what a cast
expects becomes NULL instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal integer text: an optional sign, then digits only (leading zeros allowed).
# ``\z`` is the very end; ``$`` would also match before a final newline.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# Epoch seconds that still name a valid timestamp (years 0001 to 9999).
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: Column | str) -> Column:
    """True when the text is decimal integer text; NULL for NULL."""
    return _col(c).rlike(INTEGER_TEXT)


def integer_value(c: Column | str) -> Column:
    """The bigint that integer text spells, else NULL (also when out of range).

    ``try_cast`` alone would accept surrounding spaces, so the text is checked
    against the integer pattern first.
    """
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("bigint"))


def integer_decimal(c: Column | str) -> Column:
    """Integer text as decimal(38,0), which still orders numbers too long for bigint."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("decimal(38,0)"))


def is_json(c: Column | str) -> Column:
    """True when the whole text is one JSON value; false for NULL.

    The parsers stop after the first value.  Wrapped in brackets and in an
    object, the text parses both ways only if nothing but white space follows.
    """
    c = _col(c)
    one = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    alone = F.json_object_keys(F.concat(F.lit('{"v":'), c, F.lit("}"))) == F.array(F.lit("v"))
    return F.coalesce(one & alone, F.lit(False))


def keep_number_text(c: Column | str) -> Column:
    """JSON text with every number under a ``value`` member put in quotes, so that ``1.50`` keeps its digits."""
    return F.regexp_replace(_col(c), r'("value"\s*:\s*)(-?[0-9][0-9.eE+-]*)', r'$1"$2"')


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds text as a UTC ``timestamp_ntz``; NULL when not integer text.

    The arithmetic starts from a zone-less epoch, so the result never depends on
    the session time zone.
    """
    secs = integer_value(c)
    return F.when(
        secs.between(_MIN_EPOCH, _MAX_EPOCH),
        F.timestamp_add("SECOND", secs, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")),
    )


def typed_value(c: Column | str, kind: str) -> Column:
    """Text as another type, NULL where it doesn't spell one.

    ``bigint`` takes integer text only, ``timestamp`` takes epoch seconds and
    gives a UTC ``timestamp_ntz``; any other type name is cast as Spark does.
    """
    if kind == "bigint":
        return integer_value(c)
    if kind == "timestamp":
        return epoch_to_timestamp(c)
    return _col(c).try_cast(kind)


def epoch_to_hour(c: Column | str) -> Column:
    """The UTC hour (as ``timestamp_ntz``) holding epoch-seconds text; NULL when not integer text.

    Truncation happens on the seconds themselves, never through a time zone.
    """
    secs = integer_value(c)
    start = secs - F.pmod(secs, F.lit(3600))
    return F.when(
        secs.between(_MIN_EPOCH, _MAX_EPOCH),
        F.timestamp_add("SECOND", start, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")),
    )


def underscore_name(c: Column | str) -> Column:
    """Key name with every dot turned into an underscore."""
    return F.translate(_col(c), ".", "_")


def underscore_keys(m: Column | str) -> Column:
    """A map with every dot in its keys turned into an underscore.

    Two keys that become the same name (``a.b`` and ``a_b``) make the
    expression fail rather than silently drop one value; session maps keep the
    stored names for that reason.
    """
    return F.transform_keys(_col(m), lambda k, v: F.translate(k, ".", "_"))


def column_name(key: str) -> str:
    """The wide-table column name of a key (dots become underscores)."""
    return key.replace(".", "_")
