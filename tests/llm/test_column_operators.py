"""Operators that judge or change each text by itself, on small made-up rows."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from metafold.llm import chat, decontamination, jobs, language, mixing, pii, toxicity, url_filter

# Column names that the operators use inside, to show that they don't clash.
EXTRA = "id string, text string, part string, label string, spans string"


def test_chats_read_back_exactly(spark):
    # Made-up turns with the template's own marks, some escaped already.
    texts = ["</s>[INST] ok [/INST]", r"[\INST] \ [\\/INST]", "", "a\n[NEXT]b", None]
    rows = [(1, i, role, t) for i, (role, t) in enumerate(zip(["user", "user", "assistant", "assistant", None], texts))]
    rows += [(2, None, "assistant", "x"), (2, 1, "a[TEXT]b", "y"), (2, 1, "a[TEXT]b", "y"), (None, 0, "user", "z")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(1))
    out = chat.format_chats(df).select("conv_id", chat.read_turns(F.col("formatted")).alias("t"), chat.loss_text(F.col("segments")).alias("loss"))
    got = {r.conv_id: ([tuple(t) for t in r.t], r.loss) for r in out.collect()}
    assert got[1] == ([(r[2] or "", r[3] or "") for r in rows[:5]], texts[2] + texts[3])
    assert got[2] == ([("assistant", "x"), ("a[TEXT]b", "y"), ("a[TEXT]b", "y")], "x")
    assert got[None] == ([("user", "z")], "")
    assert chat.format_chats(df.limit(0)).count() == 0


def brute_hits(text, items, window):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = words(text), set(), set()
    for i, item in items:
        w = words(item)
        for k in range(max(1, len(w) - window + 1)) if w else ():
            part = w[k : k + window]
            for at in range(len(own) - len(part) + 1):
                if own[at : at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(str(i))
    return len(own), len(hit), found


@pytest.mark.parametrize("block_bytes", [1 << 20, 12])
def test_benchmark_matches_equal_brute_force(spark, block_bytes):
    items = [(1, "a b c d e"), (2, "É f"), (3, None), (4, "..."), (5, "b c d x b c d"), (5, "b c d x b c d")]
    texts = ["A, b c-d e f", None, "", "z b c d x b c d e é F", "a b", "a b c " * 50, "c d e"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, benchmark_matches string")
    found = decontamination.benchmark_matches(docs, spark.createDataFrame(items, "item_id int, text string"), window=3, block_bytes=block_bytes)
    for r in found.collect():
        m = r.benchmark_matches
        assert (m.n_words, m.n_hit, {x.item_id for x in m.matches}) == brute_hits(r.text, items, 3), r.text
    longest = found.where("doc_id = 3").first().benchmark_matches.matches
    assert any((x.item_id, x.word, x.n_words) == ("5", 1, 7) for x in longest)
    none = spark.createDataFrame([], "item_id int, text string")
    assert decontamination.remove_contaminated(docs, none).columns == docs.columns
    assert decontamination.remove_contaminated(docs, none).count() == len(texts)


def test_benchmark_matches_on_repetitive_texts(spark):
    rng = random.Random(7)
    text = lambda n: " ".join(rng.choices("abc", [5, 2, 1], k=n))
    items = [(i, text(rng.randrange(12))) for i in range(25)]
    docs = spark.createDataFrame([(i, text(rng.randrange(60))) for i in range(80)], "doc_id int, text string")
    for r in decontamination.benchmark_matches(docs, spark.createDataFrame(items, "item_id int, text string"), window=4).collect():
        m = r.benchmark_matches
        assert (m.n_words, m.n_hit, {x.item_id for x in m.matches}) == brute_hits(r.text, items, 4), r.text
        own = r.text.split()
        for x in m.matches:  # verbatim, and no longer match at the same place
            item = items[int(x.item_id)][1].split()
            assert own[x.word : x.word + x.n_words] == item[x.item_word : x.item_word + x.n_words]
            assert x.word == 0 or x.item_word == 0 or own[x.word - 1] != item[x.item_word - 1]
            a, b = x.word + x.n_words, x.item_word + x.n_words
            assert a == len(own) or b == len(item) or own[a] != item[b]


def test_one_word_repeated_in_text_and_item():
    tests = decontamination.test_windows(["1"], ["x " * 2000])
    tracemalloc.start()
    (found,) = decontamination.match_shard(tests, pa.array(["x " * 80_000])).to_pylist()
    assert tracemalloc.get_traced_memory()[1] < 300 << 20
    tracemalloc.stop()
    assert found["n_hit"] == 80_000 and len(found["matches"]) == 81_981  # one for each offset with ten words or more


@pytest.mark.parametrize("block_bytes", [1 << 20, 1])
def test_benchmark_items_without_an_id_are_found(spark, tmp_path, block_bytes):
    docs = spark.createDataFrame([(1, "q x y z"), (2, "a b c x y z"), (3, "q")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "x y z"), ("7", "a b c")], "item_id string, text string")
    found = decontamination.benchmark_matches(docs, items, block_bytes=block_bytes).collect()
    assert {r.doc_id: (r.benchmark_matches.n_hit, {m.item_id for m in r.benchmark_matches.matches}) for r in found} == {1: (3, {None}), 2: (6, {None, "7"}), 3: (0, set())}
    assert [r.doc_id for r in decontamination.remove_contaminated(docs, items, block_bytes=block_bytes).collect()] == [3]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.doc_id: (r.n_hit, r.n_items) for r in jobs.benchmark_hits(spark, str(tmp_path)).collect()} == {1: (3, 0), 2: (6, 1), 3: (0, 0)}


def test_rules_find_personal_data(spark):
    # Made-up addresses and numbers.
    text = "é a.b@x.org, c@d 10.0.0.256 10.0.0.25, 4111 1111 1111 1111 and +49 (30) 901820"
    found = [(k, text[a:b]) for k, a, b in pii.rule_spans(text)]
    assert found == [("email", "a.b@x.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 901820")]
    assert pii.rule_spans("a@b.c@d.e") == [("email", 0, 5)]
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "no data")], "doc_id int, text string")
    clean = [r.text for r in pii.redact(docs, None).orderBy("doc_id").collect()]
    assert clean == ["é [EMAIL], c@d 10.0.0.256 [IP], [CARD] and [PHONE]", None, "", "no data"]


def test_tagger_learns_what_the_rules_miss(spark):
    # Made-up numbers; the last text's phone number runs into another number.
    rows = [(i, f"call +1 ({200 + i}) 555-{1000 + i} now or {i} times") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    model = pii.train(pii.rule_labelled(docs))
    odd = "call +1 (333) 555-1234 10.1.2.3 now"
    found = pii.find(spark.createDataFrame([(odd,)], "text string"), model).first().pii
    assert ("phone", "+1 (333) 555-1234", False) in [(s.kind, odd[s.start : s.end], s.rule) for s in found]
    empty = pii.train(pii.rule_labelled(docs.limit(0)))
    assert pii.find(docs, empty).where(F.exists("pii", lambda s: ~s["rule"])).count() == 0


def test_languages_on_held_out_texts(spark):
    words = {"aa": ["kato", "mira", "suno"], "bb": ["schwer", "blick", "grund"], "cc": ["élan", "été", "çava"]}
    rows = [(i, " ".join(words[lang][(i + k) % 3] for k in range(8)), lang) for i, lang in enumerate(sorted(words) * 30)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = language.train(docs.where("doc_id < 60"))
    found = language.identify(docs.where("doc_id >= 60"), model)
    assert found.where("language_id.language != lang or language_id.score < 0.9").count() == 0
    odd = spark.createDataFrame([(None, "x"), ("", "x"), ("12 +!", "x"), ("schwer " * 20000, "x")], "text string, language_id string")
    assert [tuple(r.language_id) for r in language.identify(odd, model).collect()][:3] == [("und", 0.0)] * 3
    assert language.identify(odd, model).collect()[3].language_id.language == "bb"
    assert language.identify(odd, language.train(docs.limit(0))).where("language_id.language != 'und'").count() == 0


def test_more_languages_than_bits_in_a_word(spark):
    # Made-up languages of one word each.
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(130)]
    docs = spark.createDataFrame([(i, f"{w} {w}", f"l{i:03}") for i, w in enumerate(words)], "doc_id int, text string, lang string")
    found = language.identify(docs, language.train(docs))
    assert found.where("language_id.language = lang and language_id.score > 0.9").count() == len(words)


def test_toxicity_on_held_out_texts(spark):
    # "grumble" and the pair "bad egg" stand for insults.
    mark = lambda i: ["grumble", "bad egg"][i % 2] if i % 3 == 0 else ["bad day", "good egg"][i % 2]
    rows = [(i, f"w{i % 7} x{i % 11} {mark(i)} y{i % 5}", int(i % 3 == 0)) for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.train(df.drop("toxic"), df.where("doc_id < 600").select("doc_id", "toxic"))
    scored = toxicity.score(df.where("doc_id >= 600"), model)
    assert scored.where((F.col("toxicity") >= 0.5).cast("int") != F.col("toxic")).count() == 0
    odd = toxicity.score(spark.createDataFrame([(None,), ("",)], "text string"), model).collect()
    assert odd[0].toxicity == odd[1].toxicity and 0 < odd[0].toxicity < 1
    blank = toxicity.train(df.drop("toxic"), df.select("doc_id", "toxic").limit(0))
    assert toxicity.score(df.limit(1), blank).first().toxicity == 0.5


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), (None, "/", "block")]
    index = url_filter.build_index(spark.createDataFrame(rules, "host string, path string, verdict string"))
    want = {
        "http://Example.com/en/1?x": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.org#://com/": ("x.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        f"http://{'a.' * 60_000}Example.com/en/": ("a." * 60_000 + "example.com", "/en/", "example.com/en/", "block"),
        "http://a-much-longer-name-than-any-rule.com/en/": ("a-much-longer-name-than-any-rule.com", "/en/", "com/", "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "r") for u in want], "url string, rule string")
    assert {r.url: tuple(r.url_verdict) for r in url_filter.judge(pages, index).collect()} == want
    nothing = url_filter.build_index(spark.createDataFrame([], "host string, path string, verdict string"))
    assert url_filter.judge(pages, nothing, default="block").where("url_verdict.verdict = 'block'").count() == len(want)


def test_mix_keeps_to_its_budget(spark):
    rows = [(i, "big" if i % 10 else "small", "w " * (i % 7)) for i in range(3000)] + [(3000, None, "a b"), (3001, "empty", None)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string")
    whole = mixing.mix(docs).groupBy("source").agg(F.countDistinct("doc_id").alias("ids"), F.max("mix_pass").alias("p")).collect()
    assert {r.source: r.ids for r in whole} == {"big": 2700, "small": 300, None: 1, "empty": 1}
    assert max(r.p for r in whole) <= 1
    words = mixing.words_in(F.col("text"))
    cut = mixing.mix(docs.where("source in ('big', 'small')"), budget=3000, target_entropy=10.0)
    used = {r[0]: r[1] for r in cut.groupBy("source").agg(F.sum(words)).collect()}
    assert all(1490 <= n <= 1500 for n in used.values()) and len(used) == 2  # as even as it gets, cut at a document
    assert mixing.mix(docs.limit(0)).count() == 0


def test_any_number_of_sources(spark):
    rows = [(i, f"site{i % 4000}", "w " * (1 + i % 4000 % 3)) for i in range(12_000)] + [(i, "big", "w w") for i in range(12_000, 20_000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id int, source string, text string"), max_repeats=3.0)
    taken = mixed.groupBy("source").agg(F.countDistinct("doc_id").alias("ids"), F.count("*").alias("n"))
    assert taken.where("(source = 'big' and ids = 8000 and n = 8000) or (source <> 'big' and ids = 3 and n between 6 and 9)").count() == 4001


def test_exponents_meet_their_limits():
    sizes, sources = np.array([1e3, 1e4, 1e6]), np.array([50, 3, 1])
    shares = sizes / (sizes * sources).sum()
    found = mixing.solve(sizes, sources, None, 4.0, None)
    repeats = found.scale * shares ** (found.exponent - 1)
    assert abs(repeats.max() - 4) < 1e-6 and abs(repeats.min() - 1) < 1e-9
    found = mixing.solve(sizes, sources, 500_000, 0.0, 2.0)
    weights = found.scale * shares ** (found.exponent - 1) * sizes / 500_000
    assert abs((weights * sources).sum() - 1) < 1e-9 and abs(-(sources * weights * np.log(weights)).sum() - 2) < 1e-6
