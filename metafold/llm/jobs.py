"""The operators applied to whole tables: each job takes a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.llm import decontamination, embedding_dedup, language, mixing, pii, repeated_text, secret_scan, simhash, toxicity, url_filter
from metafold.llm.sampling import held_out
from metafold.runtime import read_table

#: Hosts and paths that pages may or may not come from; the longest that fits decides.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and which items they are from; items without an id aren't listed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.array_compact(F.col("benchmark_matches")["matches"]["item_id"])))
    return found.select("doc_id", F.col("benchmark_matches.n_words"), F.col("benchmark_matches.n_hit"), items.alias("items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train(docs.where(~held_out("doc_id")))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), F.col("language_id.language").alias("lang_pred"), F.col("language_id.score").alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~held_out("doc_id")))
    scored = toxicity.score(docs, model, out_col="score")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = pii.find(docs, pii.train(pii.rule_labelled(docs)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("pii", lambda s: s["rule"])
    number_of = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint")
    counts = [number_of(kind).alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("pii")).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secret_scan.find(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = ["assign", "access", "hex"]
    number_of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *[number_of(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(secret_scan.listed(base), 256).alias("base_sha256"),
        secret_scan.listed(F.col("secrets")).alias("spans"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed, and by which rule."""
    index = url_filter.build_index(spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))
    judged = url_filter.judge(read_table(spark, data_dir, "pages").select("page_id", "url"), index)
    return judged.select("page_id", "url_verdict.*")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), simhash.as_hex(F.col("print")).alias("fingerprint"), F.col("component").alias("component_id"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with the number of near copies, the group it belongs to, and whether it stands for the group."""
    found = embedding_dedup.near_duplicates(read_table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur more than once."""
    left = repeated_text.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training order of all documents, with small sources repeated up to twice."""
    return mixing.mix(read_table(spark, data_dir, "documents")).select("doc_id", "source", "mix_pass", "mix_position")
