"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, folds: int = 5) -> Column:
    """True for the rows kept for evaluation: crc32 of the id as text divides by ``folds``.  A null id is held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(True))


def about_per_class(rows: DataFrame, class_col: str, id_col: str, bound: int, max_classes: int | None = None) -> tuple[DataFrame, dict]:
    """Rows of each class up to about ``bound``, chosen by a hash of their id, and the count of all rows by class.

    The same rows are chosen whenever the table holds the same ids.  Rows
    without a class are left out.  More than ``max_classes`` classes raise, if
    it is given.
    """
    found = rows.where(F.col(class_col).isNotNull()).groupBy(class_col).count()
    counts = {r[0]: r[1] for r in (found if max_classes is None else found.limit(max_classes + 1)).collect()}
    if max_classes is not None and len(counts) > max_classes:
        raise ValueError(f"{class_col} has more than {max_classes} values")
    kind = rows.schema[class_col].dataType.simpleString()
    chances = rows.sparkSession.createDataFrame([(value, min(1.0, bound / n)) for value, n in counts.items()], f"_class {kind}, _chance double")
    draw = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    drawn = rows.join(F.broadcast(chances), (F.col(class_col) == F.col("_class")) & (draw < F.col("_chance")))
    return drawn.drop("_class", "_chance"), counts
