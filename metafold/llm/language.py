"""Language identification with bit-sliced Bloom filters over character n-grams.

One table row holds one bit per language, so a single lookup tells all
languages whose filter contains an n-gram.  A text's hits are counted per
language, corrected for the filters' false positives, and the language with the
largest share of known n-grams wins.  The model is a table of fixed size for
every 64 languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metafold.llm.sampling import about_per_class
from metafold.llm.text import LOWER, eight_bytes, mix, pieces, sums_by_row

GRAM = 5  # bytes of an n-gram
PIECE_BYTES = 1 << 20
SLOTS = 1 << 20  # rows of the filter table
PROBES = 2
UNKNOWN = "und"
#: ASCII letters in lower case and non-ASCII bytes stay, all else reads as a space.
LETTERS = bytes(LOWER[c] if chr(LOWER[c]).isalpha() or c >= 128 else 32 for c in range(256))


class LanguageModel(NamedTuple):
    languages: list[str]
    table: np.ndarray  # (words, SLOTS): one bit for each language in each slot, 64 languages a word
    false_positives: np.ndarray  # chance that a filter holds an n-gram it was not given


def grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For bounded pieces of the column: number of rows, hashes of all n-grams, and row bounds among them.

    Texts read with a space on either side; n-grams are centred on a letter.
    """
    side, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    spaced = pc.binary_join_element_wise(side, pc.fill_null(texts.cast(pa.large_string()), ""), side, space)
    for piece in pieces(spaced, PIECE_BYTES):
        data = np.frombuffer(piece.data.tobytes().translate(LETTERS), np.uint8)
        usable = data[GRAM // 2 : GRAM // 2 + piece.size] != 32
        for back in range(1, GRAM):
            usable[piece.offsets[1:] - back] = False  # would run into the next text
        places = np.flatnonzero(usable)
        window = eight_bytes(data)[places] & np.uint64((1 << 8 * GRAM) - 1)
        yield piece.rows, mix(window), np.searchsorted(places, piece.offsets)


def slots(hashes: np.ndarray) -> list[np.ndarray]:
    """The table rows of each n-gram, one array for each probe."""
    return [(hashes >> np.uint64(20 * k)).astype(np.int64) & (SLOTS - 1) for k in range(PROBES)]


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column("language").to_pylist()
        for language in sorted(set(languages)):
            own = batch.column("text").filter(pc.equal(batch.column("language"), language))
            for _, hashes, _ in grams(own):
                keys, counts = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts, pa.int64())], ["language", "gram", "n"])


def train(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = 2000,
    min_rate: float = 2e-5,
    min_share: float = 0.25,
) -> LanguageModel:
    """Learns from about ``docs_per_language`` labelled texts of each language.

    A filter gets the n-grams that make up at least ``min_rate`` of its
    language (so at most ``1 / min_rate`` of them) and are at least
    ``min_share`` as frequent there as in any other language.  Rows without
    text or language are left out; without any others the model knows no
    language.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("language")).where("text is not null")
    sample, _ = about_per_class(rows, "language", "id", docs_per_language)
    counts = sample.select("text", "language").mapInArrow(count_grams, "language string, gram bigint, n bigint").groupBy("gram", "language").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    rates = counts.join(F.broadcast(totals), "language").select("gram", "language", (F.col("n") / F.col("total")).alias("rate"))
    known = rates.groupBy("gram").agg(F.max("rate").alias("top"), F.collect_list(F.struct("language", "rate")).alias("each")).where(F.col("top") >= min_rate)
    picked = known.select("gram", F.inline("each"), "top").where((F.col("rate") >= min_rate) & (F.col("rate") >= min_share * F.col("top"))).select("gram", "language").toArrow()
    names = np.array(picked.column("language").to_pylist(), dtype=object)
    hashes = picked.column("gram").to_numpy().view(np.uint64)
    languages = sorted(set(names))
    kind = next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if min(len(languages), 64) <= 8 * np.dtype(k).itemsize)
    table = np.zeros((max(1, -(-len(languages) // 64)), SLOTS), kind)
    wrong = np.zeros(len(languages))
    for i, language in enumerate(languages):
        word, bit = table[i // 64], i % 64
        for rows_hit in slots(hashes[names == language]):
            word[rows_hit] |= kind(1 << bit)
        wrong[i] = np.mean((word >> kind(bit)) & kind(1)) ** PROBES
    return LanguageModel(languages, table, wrong)


def identify_texts(model: LanguageModel, texts: pa.Array) -> pa.Array:
    """``struct<language, score>`` of every text."""
    best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    at = 0
    for rows, hashes, bounds in grams(texts):
        if model.languages:
            first, *more = slots(hashes)
            n = np.diff(bounds)
            top = np.full(rows, -np.inf)
            for i, wrong in enumerate(model.false_positives):
                if i % 64 == 0:
                    mask = model.table[i // 64][first]
                    for other in more:
                        mask &= model.table[i // 64][other]
                hits = sums_by_row((mask >> mask.dtype.type(i % 64)) & mask.dtype.type(1), bounds)
                share = (hits / np.maximum(n, 1) - wrong) / (1 - wrong)
                better = share > top
                best[at : at + rows][better] = i
                top[better] = share[better]
            score[at : at + rows] = top
        at += rows
    lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False) & bool(model.languages)
    names = pa.array([*model.languages, UNKNOWN], pa.string()).take(pa.array(np.where(lettered, best, len(model.languages))))
    return pa.StructArray.from_arrays([names, pa.array(np.where(lettered, np.clip(score, 0, 1), 0.0))], names=["language", "score"])


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", out_col: str = "language_id") -> DataFrame:
    """``docs`` with ``out_col``, a struct of the language and the corrected share of n-grams that it knows (0 to 1).

    Whole texts are read.  A null text, one without letters, and any text under
    a model without languages get ``und`` and 0.  Ties go to the first language
    by name.  An existing column ``out_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language:string,score:double>")
    def guess(texts: pa.Array) -> pa.Array:
        return identify_texts(shared.value, texts)

    return docs.withColumn(out_col, guess.asNondeterministic()(F.col(text_col)))  # run once, not for each use
