"""Prepares a training corpus: each stage keeps the table's columns and works on what the stage before it left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.llm import decontamination, language, mixing, pii, simhash
from metafold.runtime import fresh_dir, read_table, write_parquet

#: Share of a text's letter sequences that its language must know.  Prose has over 0.8; a few words can have none.
LEAST_SCORE = 0.05


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters or in no known language; the others get the language found.

    The score of a short text says little, so a document goes only if its score
    is too low even with the error that a text of its length can have.  Without
    any labelled document no language is known, and all documents stay.
    """
    model = language.train(docs)
    if not model.languages:
        return docs
    found = language.identify(docs, model, out_col="_language")
    highest = F.col("_language.score") + 1 / F.sqrt(F.greatest(F.length("text"), F.lit(1)))
    kept = found.where((F.col("_language.language") != language.UNKNOWN) & (highest >= LEAST_SCORE))
    return kept.withColumn("lang", F.col("_language.language")).drop("_language")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return simhash.remove_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that repeat passages of the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind and counts the characters again."""
    clean = pii.redact(docs, pii.train(pii.rule_labelled(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training set: small sources repeated up to twice, with every document's place in the training order."""
    return mixing.mix(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_text),
    ("personal data", redact_personal_data),
    ("mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents; each result is written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_parquet(stage(spark, docs, data_dir), f"{folder}/{i}")
    return docs
