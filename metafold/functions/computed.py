"""Columns that are computed at one place in a query."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(table: DataFrame, *names: str) -> DataFrame:
    """``table`` with the named columns computed here, once a row.

    Spark moves filters towards the source and copies the expressions of their
    columns into them, so a text would be parsed again for every mention of a
    column that comes from it.  It only refers to what a generator returns.
    """
    others = [c for c in table.columns if c not in names]
    packed = table.select(*others, F.struct(*names).alias("_computed"))
    return packed.select(*others, F.inline(F.array("_computed"))).select(*table.columns)
