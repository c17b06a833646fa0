"""Operators that compare all rows, against brute force on small made-up rows."""

import hashlib
import random

import numpy as np
import pytest

from metafold.llm import embedding_dedup, grouping, repeated_text, simhash
from metafold.llm.suffix_array import MAX_BYTES, common_prefixes, suffix_ranks
from metafold.llm.text import PAD


def smallest_reachable(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(70)] + [(300, 300)]
    found = {r.id: r.root for r in grouping.components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = smallest_reachable({x for link in links for x in link}, links)
    assert found == {i: r for i, r in want.items() if i != r}
    assert grouping.components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block", [2048, 8])
def test_simhash_links(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    base = "one two three four five six seven eight nine ten " * 5
    texts = [base + f"w{i % 40} " * (i % 3) for i in range(80)] + [None, "", " \n", "a", "A", "b c"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "y")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, print string")).collect()
    assert len(found) == len(rows)
    prints = {r.id: r.print % 2**64 for r in found}
    assert prints[80] == prints[81] == prints[82] == 0 and prints[83] == prints[84]
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {r.id: r.component for r in found} == smallest_reachable(prints, links)


@pytest.mark.parametrize(("group", "block"), [(2048, 8192), (4, 1024), (4, 16), (100, 16)])
def test_vector_links(spark, monkeypatch, group, block):
    monkeypatch.setattr(embedding_dedup, "GROUP", group)
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 16))
    vectors = [(centres[i % 20] + 0.25 * rng.standard_normal(16)).tolist() for i in range(200)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    rows = list(enumerate(vectors + odd))
    found = {r.id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), recall=0.9999).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    truth = np.append(linked.sum(1), [0, 0, 0, 0, 0, 1, 1])
    got = np.array([found[i].n_links for i in range(len(rows))])
    assert (got <= truth).all() and got.sum() >= 0.99 * truth.sum()
    assert found[206].component == 205 and found[200].component == 200


def test_suffix_order_and_common_prefixes():
    rng = np.random.default_rng(0)
    for n in range(1, 120, 3):
        text = bytes(rng.integers(97, 97 + 1 + n % 3, n).astype(np.uint8)) * (1 + n % 2)
        data = np.frombuffer(text + bytes(PAD), np.uint8)
        order = sorted(range(len(text)), key=lambda i: text[i:])
        ranks = suffix_ranks(data)
        assert list(np.argsort(ranks)) == order
        for here, before, size in zip(*common_prefixes(data, ranks, np.array([0]), np.array([len(text)])), strict=True):
            if ranks[here]:
                same = next((k for k in range(len(text)) if text[here : here + k + 1] != text[before : before + k + 1] or here + k >= len(text)), len(text))
                assert (before, size) == (order[ranks[here] - 1], same)


def without_repeats(texts, length):
    seen = {}
    for i, t in enumerate(texts):
        for k in range(len(t) - length + 1):
            seen[t[k : k + length]] = seen.get(t[k : k + length], 0) + 1
    for t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone[k : k + length] = True
        yield int(gone.sum()), int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum()), bytes(np.frombuffer(t, np.uint8)[~gone])


@pytest.mark.parametrize("stretches", [1024, 4])
def test_repeated_passages(spark, monkeypatch, stretches):
    monkeypatch.setattr(repeated_text, "STRETCHES", stretches)
    rng = random.Random(5)
    prose = lambda n: "".join(rng.choice("abcdeé \0") for _ in range(n))
    shared, line = prose(700), prose(401)
    texts = [prose(rng.randrange(0, 900)) + shared[rng.randrange(0, 200) :] + prose(50) for _ in range(25)]
    texts += [prose(300) + line, line + prose(300), line[:399], "ab" * 900, None, "", prose(500), texts[0], line * 3]
    ids = [0, None, *range(2, len(texts))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, start int")
    found = sorted(repeated_text.remove_repeats(docs).collect(), key=lambda r: 1 if r.id is None else r.id)
    want = list(without_repeats([(t or "").encode() for t in texts], 400))
    for row, text, (removed, spans, kept) in zip(found, texts, want, strict=True):
        assert (row.n_bytes, row.n_removed, row.n_spans, hashlib.md5(row.kept).digest()) == (len((text or "").encode()), removed, spans, hashlib.md5(kept).digest()), row.id
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("length", "copies"), [(400, 16000), (3000, 900)])
def test_passage_in_more_surroundings_than_a_suffix_array_holds(spark, monkeypatch, length, copies):
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", 1 << 30)  # all in one shard
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choices("abcdefgh", k=n))
    shared = letters(length)
    texts = [letters(8) + shared + letters(8) for _ in range(copies)]
    assert sum(map(len, texts)) > MAX_BYTES
    found = sorted(repeated_text.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length=length).collect(), key=lambda r: r.id)
    assert [(r.n_removed, r.n_spans, bytes(r.kept)) for r in found] == list(without_repeats([t.encode() for t in texts], length))


def test_copies_of_a_vector_count_as_links(spark):
    near, far = [1.0, 0.0], [0.0, 1.0]
    rows = [(4, near), (2, near), (2, near), (9, near), (3, [1.0, 0.1]), (7, far), (8, far), (5, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted(tuple(r) for r in embedding_dedup.near_duplicates(table, recall=0.9999).collect())
    assert found == [(2, 3, 2), (2, 3, 2), (3, 3, 2), (4, 3, 2), (5, 0, 5), (7, 1, 7), (8, 1, 7), (9, 3, 2)]


def test_links_of_many_vectors_at_default_settings(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((1500, 24))
    vectors = np.repeat(centres, 8, axis=0) + 0.33 * rng.standard_normal((12000, 24))  # about half of the close ones are linked
    vectors[:3000] = centres[0] + 0.15 * rng.standard_normal((3000, 24))  # a large group of near copies
    vectors = vectors.astype(np.float32)
    vectors[5000:5008] *= np.float32(1e30)  # their squares overflow in single precision
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).toPandas().set_index("id").sort_index()
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    truth = np.concatenate([(unit[at : at + 1000] @ unit.T >= 0.9).sum(1) - 1 for at in range(0, 12000, 1000)])
    assert (found.n_links <= truth).all()
    assert found.n_links[3000:].sum() >= 0.95 * truth[3000:].sum() > 1000
    assert found.n_links[:3000].sum() >= 0.95 * truth[:3000].sum()
    assert (found.component[:3000] == 0).all()
