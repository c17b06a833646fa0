"""Each stage of the corpus pipeline on made-up documents, and all of them in a row."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"aa": ["kato", "mira", "suno", "lando", "floro", "birdo", "domo"], "bb": ["schwer", "blick", "grund", "wald", "stein", "haus", "licht"]}
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def document(rng, i, text=None, lang=None):
    lang = lang or rng.choice(sorted(WORDS))
    text = text if text is not None else " ".join(rng.choices(WORDS[lang], k=60))
    return (i, text, lang, f"s{i % 3}", len(text))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(9)
    rows = [document(rng, i) for i in range(300)]
    rows += [(300, "жшщ " * 400, None, "s0", 1600), (301, "12 34", None, "s0", 5), (302, None, None, None, None), (303, "", "aa", "s1", 0)]
    rows += [(304, rows[5][1], "aa", "s1", rows[5][4]), document(rng, 305, f"{rows[6][1]} {PASSAGE}"), document(rng, 306, rows[7][1] + " write to ann@mail.example now")]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("x", PASSAGE)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_stages(spark, docs, folder):
    stages = dict(corpus_pipeline.STAGES)
    every = ids(docs)
    assert ids(stages["language"](spark, docs, folder)) == [i for i in every if i not in (300, 301, 302, 303)]
    assert ids(stages["near copies"](spark, docs, folder)) == [i for i in every if i not in (303, 304)]  # texts without words are alike
    assert ids(stages["benchmark"](spark, docs, folder)) == [i for i in every if i != 305]
    clean = stages["personal data"](spark, docs, folder).where("doc_id = 306").first()
    assert clean.text.endswith("write to [EMAIL] now") and clean.n_chars == len(clean.text)
    assert sorted(set(ids(stages["mix"](spark, docs, folder)))) == every
    for name, stage in corpus_pipeline.STAGES:
        none = stage(spark, docs.limit(0), folder)
        assert none.count() == 0 and (name == "mix" or none.columns == docs.columns)


def test_documents_without_labels_stay(spark, docs, folder):
    bare = docs.withColumn("lang", F.lit(None).cast("string"))
    assert ids(corpus_pipeline.keep_known_languages(spark, bare, folder)) == ids(docs)


def test_all_stages_in_a_row(spark, docs, folder):
    left = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert left == set(ids(docs)) - {300, 301, 302, 303, 304, 305}
