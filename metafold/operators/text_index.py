"""An index of the text in meta values, so that a search need not read them all.

For every place in a value the index has the three characters that begin there,
in lower case; after the end of a value come two end marks, so a term of one or
two characters is found as the beginning of such a piece.  A search looks up the
pieces of its terms, takes the values that have them all, and confirms the
terms in their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.operators.select import non_null

PIECE = 3
END = "\0"  # no value is searched for it
PARTS = 64


def write_text_index(meta: DataFrame, path: str) -> None:
    """Indexes every value of every key in a new folder.

    ``values`` has each distinct key and value with its number of sessions,
    ``pieces`` what they are found by, in order, so that a lookup skips most row
    groups.
    """
    seen = non_null(meta).select("key", "value", "session_id").distinct()
    counted = seen.groupBy("key", "value").agg(F.count("*").alias("sessions"))
    # A value's part is the folder its text is stored in.  Its number is given as it is written, and short,
    # because it is stored again for every piece.
    dealt = counted.withColumn("part", F.pmod(F.xxhash64("key", "value"), F.lit(PARTS)).cast("int")).hint("rebalance", "part")
    dealt.withColumn("id", F.monotonically_increasing_id()).write.mode("errorifexists").partitionBy("part").parquet(f"{path}/values")
    stored = meta.sparkSession.read.parquet(f"{path}/values")
    text = F.concat(F.lower("value"), F.lit(END * (PIECE - 1)))
    at_every_place = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{PIECE}}}))"), 1)
    pieces = stored.select("id", "part", F.explode(F.array_distinct(at_every_place)).alias("piece"))
    pieces.orderBy("piece", "part", "id").write.mode("errorifexists").parquet(f"{path}/pieces")


def search_text_index(spark: SparkSession, path: str, terms: list[str]) -> DataFrame:
    """``(term, key, value, sessions)`` for every indexed value that contains a term, whatever its case.

    An empty term, or one with an end mark, raises ``ValueError``.
    """
    if not terms or not all(terms) or any(END in t for t in terms):
        raise ValueError("search terms must not be empty")
    pieces, values = spark.read.parquet(f"{path}/pieces"), spark.read.parquet(f"{path}/values")
    found = None
    for term in dict.fromkeys(terms):
        low = spark.range(1).select(F.lower(F.lit(term))).first()[0]  # as Spark has it
        if len(low) < PIECE:
            wanted = [low]
            hits = pieces.where((F.col("piece") >= low) & F.col("piece").startswith(low)).select("id", "part").distinct()
        else:
            wanted = sorted({low[i : i + PIECE] for i in range(len(low) - PIECE + 1)})
            hits = pieces.where(F.col("piece").isin(wanted)).groupBy("id", "part").agg(F.count("*").alias("n")).where(F.col("n") == len(wanted))
        hits = hits.select("id", "part", F.lit(term).alias("term"), F.lit(low).alias("low"))
        found = hits if found is None else found.unionByName(hits)
    return values.join(found, ["part", "id"]).where(F.contains(F.lower("value"), F.col("low"))).select("term", "key", "value", "sessions")
