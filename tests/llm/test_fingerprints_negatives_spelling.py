"""Fingerprints, hard negatives and spelling variants on small made-up rows."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from ritma.llm import fingerprints, hard_negatives, spelling


def test_fingerprints_tell_changed_from_other_texts(spark):
    random = np.random.default_rng(1)

    def words(n):
        return [f"w{int(x)}" for x in np.minimum(random.zipf(1.2, n), 3000)]

    texts = [words(int(n)) for n in random.integers(40, 400, 80)]
    changed = [[*t[: -len(t) // 5], *words(len(t) // 5)] for t in texts]
    rows = [(i, " ".join(a), " ".join(b), 1) for i, (a, b) in enumerate(zip(texts, changed, strict=True))]
    rows += [(100, None, "", 1), (101, "One two.", "one TWO", 1), (102, " ?!\n", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, changed string, words int")
    lexicon = fingerprints.choose_lexicon(docs)
    prints = docs.select(
        "doc_id",
        fingerprints.fingerprint(F.col("text"), lexicon).alias("own"),
        fingerprints.fingerprint(F.col("changed"), lexicon).alias("changed"),
    ).cache()
    near = {r[0]: r[1] for r in prints.select("doc_id", fingerprints.likeness(F.col("own"), F.col("changed"))).collect()}
    other = prints.select((F.col("doc_id") + 1).alias("doc_id"), F.col("own").alias("last"))
    far = dict(tuple(r) for r in prints.join(other, "doc_id").select("doc_id", fingerprints.likeness(F.col("own"), F.col("last"))).collect())
    assert near[100] == near[101] == near[102] == 1
    assert sum(near[i] > far[i] for i in range(1, 80)) >= 75
    assert all(0 <= x <= 1 for x in [*near.values(), *far.values()])
    empty = docs.limit(0)
    assert empty.select(fingerprints.fingerprint(F.col("text"), fingerprints.choose_lexicon(empty))).count() == 0


def test_lexicon_keeps_the_band(spark, monkeypatch):
    texts = [" ".join(["all", f"half{i % 2}", f"few{i // 3}", f"one{i}"]) for i in range(30)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert set(fingerprints.choose_lexicon(docs).split()) == {f"few{i}" for i in range(10)}
    # 120 pairs of document and word: at most 60 words reach two documents, at most 8 reach 15.
    monkeypatch.setattr(fingerprints, "LEXICON_WORDS", 8)
    monkeypatch.setattr(fingerprints, "MOST_COMMON", 0.6)
    assert set(fingerprints.choose_lexicon(docs).split()) == {"half0", "half1"}


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (129, 65, 77), (40, 0, 3)])
@pytest.mark.parametrize("largest", [300, 2**27])
def test_products_are_exact(shape, largest):
    random = np.random.default_rng(0)
    m, k, n = shape
    a, b = random.integers(-largest, largest, (m, k)), random.integers(-largest, largest, (k, n))
    assert (hard_negatives.multiply(a, b) == a @ b).all()


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 7)
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 16)
    random = np.random.default_rng(2)
    # Few values, so that many scores tie.
    rows = [(i, int(random.integers(3)), [float(x) for x in random.integers(-1, 3, 5) / 4]) for i in range(120)]
    rows[5] = (5, 1, rows[5][2][:3])
    odd = [(200, None, [1.0] * 5), (201, 1, None), (202, 1, [None] * 5), (203, 1, [float("nan")] * 5), (204, 2, [float("inf")] * 5), (None, 1, [1.0] * 5)]
    table = spark.createDataFrame([*rows, rows[3], rows[20], *odd], "vec_id long, label int, embedding array<double>").repartition(4)
    whole = hard_negatives.whole_vectors(table, "vec_id", "embedding", "label")
    got = hard_negatives.hard_negatives(whole, whole.where("id % 10 = 0")).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
    vectors = np.array([[*v, 0, 0][:5] for _, _, v in rows]) * 256
    score = (vectors @ vectors.T).astype(int)
    expected = []
    for a in range(0, 120, 10):
        order = sorted(range(120), key=lambda j: (-score[a, j], j))
        for p in [j for j in order if j != a and rows[j][1] == rows[a][1]][:5]:
            fits = [j for j in order if rows[j][1] != rows[a][1] and 30 * score[a, p] <= 100 * score[a, j] <= 90 * score[a, p]]
            expected += [(a, p, i, j, score[a, p], score[a, j]) for i, j in enumerate(fits[:10], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert hard_negatives.hard_negatives(whole.limit(0), whole.limit(0)).count() == 0


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TRIE_LETTERS", 9)
    random = np.random.default_rng(3)
    base = ["aaaaaaa", "aaaaaaaa", "banana", "bananaé", "x" * 300, "x" * 301, "x" * 150 + "y" + "x" * 150]
    base += ["".join(random.choice(list("abé"), int(n))) for n in random.integers(1, 12, 150)]
    counts = {w: int(10 ** random.integers(0, 5)) for w in base}
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if counts[v] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    table = spark.createDataFrame([*counts.items(), ("", 5), (None, 5), ("lost", None)], "word string, n long")
    rows = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling.spelling_variants(table).collect()}
    assert rows == {w: (n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}
    assert any(form.get(v) for v in form.values())
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Straße ÄPFELCHEN äpfelchen", "Letters letters1letters", "x " * 50_000 + "LETTERS", None, ""]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == {("letters", 4)}


def test_neighbours_are_symmetric(spark):
    words = ["".join(w) for n in (2, 3, 4) for w in itertools.product("ab", repeat=n)]
    pairs = {tuple(r) for r in spelling.neighbours(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert pairs == {(a, b) for a in words for b in words if _one_edit(a, b)}
