"""Periodic runs, secrets and the tree of conversation beginnings, against brute force on small made-up rows."""

import collections
import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from metafold.llm import periodic_runs, prefix_tree, secret_scan


def brute_runs(words, min_words, min_repeats):
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[start : end + period]
            smaller = any(all(x == y for x, y in zip(stretch, stretch[p:])) for p in range(1, period))
            if end > start and len(stretch) >= max(min_words, min_repeats * period) and not smaller:
                found.append((start, len(stretch), period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize(("min_words", "min_repeats"), [(2, 2), (6, 3), (24, 3)])
def test_runs_equal_brute_force(spark, min_words, min_repeats):
    rng = random.Random(min_words)
    texts = [None, "", " \t\n", "a", "ß ß ß ß " * 20, "x y " * 15 + "x y z " * 20]
    for _ in range(300):
        words = rng.choices("abc", k=rng.randrange(70))
        part = rng.choices("abcd", k=rng.randrange(1, 9))
        texts.append(rng.choice([" ", "\n\r "]).join(words + part * rng.randrange(12) + words[: rng.randrange(5)]))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, periodic string")
    for row in periodic_runs.collapse_runs(docs, min_words=min_words, min_repeats=min_repeats).collect():
        words = (row.text or "").encode().split()
        runs = brute_runs(words, min_words, min_repeats)
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (row.periodic.n_words, [tuple(r) for r in row.periodic.runs]) == (len(words), runs), row.text
        assert row.periodic.collapsed == b" ".join(w for i, w in enumerate(words) if i not in again).decode()
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_long_text_with_a_long_period():
    rng = random.Random(3)
    part = [rng.randrange(50_000) for _ in range(30_001)]
    assert periodic_runs.find_runs([-1, *part * 3, *part[:7], -2], 24, 3) == [(1, 90_010, 30_001)]
    assert periodic_runs.find_runs([5] * 50_000, 24, 3) == [(0, 50_000, 1)]


def test_most_repeated_run(spark):
    runs = [(0, 30, 4), (5, 45, 6), (5, 60, 8), (9, 24, 8)]
    df = spark.createDataFrame([(1, runs), (2, [])], "doc_id int, runs array<struct<start:bigint,length:bigint,period:bigint>>")
    best = {r.doc_id: r.best and tuple(r.best) for r in df.select("doc_id", periodic_runs.most_repeated(F.col("runs")).alias("best")).collect()}
    assert best == {1: (0, 30, 4), 2: None}


def test_entropy_of_windows():
    rng = random.Random(4)
    strings = ["".join(rng.choices("abcdefghijklmnop0123456789"[: 2 + i % 25], k=20 + 7 * i)) for i in range(120)]
    data = np.frombuffer("".join(strings).encode(), np.uint8)
    ends = np.cumsum([len(s) for s in strings])
    entropy = lambda window: -sum(n / 20 * math.log2(n / 20) for n in collections.Counter(window).values())
    want = [max(entropy(s[i : i + 20]) for i in range(len(s) - 19)) for s in strings]
    assert np.allclose(secret_scan.highest_entropy(data, ends - [len(s) for s in strings], ends), want)


# Keys and passwords below are made up for the tests.
SECRETS = {
    "é password: hunter2hunter2! x": [("assign", "password: hunter2hunter2")],
    "API-key = abcdefghijkl, api_KEY='abc/def+ghi=jkl'": [("assign", "api_KEY='abc/def+ghi=jkl")],
    "token: secret=abcdefghijklmn": [("assign", "token: secret=abcdefghijklmn")],
    "password=token: abcdefghijklmnop": [],  # the first match is too short, and its end is not looked at again
    "xAKIAABCDEFGHIJKLMN AKIAABCDEFGHIJKLM": [("access", "AKIAABCDEFGHIJKLMN")],
    "id 0123456789abcdef 0123456789abcde": [("hex", "0123456789abcdef")],
    "key q7Rz0LmX2vTn8KpW4sYc1BdF6hJg.": [("entropy", "q7Rz0LmX2vTn8KpW4sYc1BdF6hJg")],
    "é 9F4C81D7A2E65B03F7D81C4A ok": [("entropy", "9F4C81D7A2E65B03F7D81C4A")],
    "uuid 6f1Ed0a7-93Bc-4d58-8e21-7a9c05F4b3d6": [],
    "sha512-q7Rz0LmX2vTn8KpW4sYc1BdF6hJg": [],
    "test_settings_of_user_account_2_after_login, DonaudampfschifffahrtsgesellschaftskapitaenNummer7": [],
    "\u017fecret=abcdefghijklmnop to\u212aen=abcdefghijklmnop": [],  # letters that only look alike
}


def test_secrets(spark):
    rows = [(i, text, "x") for i, text in enumerate([*SECRETS, None, "", "q7Rz0LmX2vTn8KpW4sYc" * 9000])]
    found = secret_scan.find(spark.createDataFrame(rows, "doc_id int, text string, secrets string")).collect()
    got = {r.text: [(s.kind, r.text[s.start : s.end]) for s in r.secrets] for r in found if r.secrets is not None}
    assert {text: got[text] for text in SECRETS} == SECRETS
    assert got[None] == got[""] == [] and got[rows[-1][1]] == [("entropy", rows[-1][1])]
    key = "q7Rz0LmX2vTn8KpW4sYc1BdF6hJg"
    allowed = secret_scan.find(spark.createDataFrame([(key,)], "text string"), allowed=(key,))
    assert allowed.first().secrets == [] and secret_scan.find(allowed.limit(0)).count() == 0


def test_random_keys_are_found_and_words_are_not(spark):
    rng = random.Random(5)
    drawn = {"0123456789ABCDEF": 32, "abcdefghijklmnopqrstuvwxyz0123456789": 32, "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/": 40}
    keys = [(f"a {''.join(rng.choices(letters, k=size))} b", True) for letters, size in drawn.items() for _ in range(300)]
    syllables = ["an", "the", "re", "on", "ing", "ti", "ver", "mo", "la", "est", "For", "Key", "_", "-", "2", "10"]
    names = [("".join(rng.choices(syllables, k=14)), False) for _ in range(900)]
    found = secret_scan.find(spark.createDataFrame(keys + names, "text string, random boolean")).groupBy("random").agg(F.avg((F.size("secrets") > 0).cast("double")).alias("share"))
    share = {r.random: r.share for r in found.collect()}
    assert share[True] > 0.97 and share[False] < 0.02


def brute_tree(chats):
    members = collections.defaultdict(list)
    for name, turns in chats:
        told = tuple((r or "", t or "") for r, t in turns or [])
        for depth in range(len(told) + 1):
            members[told[:depth]].append((name, len(told) == depth))
    rows = []
    low = lambda part: min((i for i, _ in members[part] if i is not None), default=None)
    for part, own in members.items():
        below = [p for p in members if p[: len(part)] == part]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(i) for i in sorted(i for i, last in own if last and i is not None))
        children = sum(len(p) == len(part) + 1 for p in below)
        rows.append((low(part), len(part), low(part[:-1]) if part else None, len(own), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize(("few", "wide"), [(50, 100_000), (2, 2)])
def test_tree_of_beginnings(spark, monkeypatch, few, wide):
    monkeypatch.setattr(prefix_tree, "WIDE", wide)
    if few < 50:  # peel more of the tree level by level
        monkeypatch.setattr(prefix_tree, "FEW", few)
        monkeypatch.setattr(prefix_tree, "GROUP_BYTES", 100)
    rng = random.Random(6)
    turn = lambda: (rng.choice(["user", "assistant", None, ""]), rng.choice(["a", "é", "", None, "b" * 300]))
    chats = [(i, [turn() for _ in range(rng.randrange(5))]) for i in range(150)]
    chats += [(None, [("user", "a")]), (900, None), (901, []), (3, chats[3][1]), (902, [("user:", "a")]), (903, [("user", ":a")]), (904, [("u", "x")] * 300), (905, [("u", "x")] * 299 + [("u", "y")])]
    table = spark.createDataFrame([(*c, "x") for c in chats], "conv_id long, turns array<struct<role:string,text:string>>, path string")
    assert sorted((tuple(r) for r in prefix_tree.tree_digests(table).collect()), key=repr) == brute_tree(chats)
    assert prefix_tree.tree_digests(table.limit(0)).count() == 0


def test_digest_of_many_ids(spark):
    ids = spark.range(50_000).select((F.col("id") % 2).cast("string").alias("key"), (F.col("id") - 7).alias("id"))
    want = {str(k): hashlib.sha256(",".join(str(i - 7) for i in range(k, 50_000, 2)).encode()).hexdigest() for k in range(2)}
    assert {r.key: r.sha256 for r in prefix_tree.id_digests(ids.repartition(7), "key", "id").collect()} == want
