"""Fingerprints and likeness of edited texts, on texts made up for the test."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from stratus.llm import spot_signatures as spots

SCHEMA = "doc_id long, text string, fingerprint string, place long"


def sentence(seed, words=200):
    draw = random.Random(seed)
    names = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(words)]
    return " ".join(w if k % 4 else draw.choice(["the", "of", "und", "la"]) for k, w in enumerate(names))


def test_signatures_follow_common_words():
    def named(text):
        return next(spots.signature_sets(pa.array([text])))

    base = "x1 x2 x3 x4 x5 x6 x7 x8 the big house of my friend"
    assert len(np.intersect1d(named(base), named(base.replace("friend", "uncle")))) < len(named(base))
    # One chain of "the" joins words across other common ones.
    assert len(np.setdiff1d(named("the the big house"), named("the big house"))) == 0
    assert len(named("")) == len(named(" \n ")) == 0


def test_likeness_is_jaccard():
    a, b = np.arange(0, 60, dtype=np.uint32), np.arange(30, 90, dtype=np.uint32)
    assert spots.likeness(a, b) == 30 / 90 and spots.likeness(a, a) == 1
    assert spots.likeness(a[:0], a[:0]) == 1 and spots.likeness(a[:0], a) == 0
    assert spots.likeness(a[:1], np.arange(5000, dtype=np.uint32)) == 0


def test_edits_and_neighbours(spark, monkeypatch):
    texts = [sentence(k) for k in range(30)] + [None, "", " \t", "one", "Ünï 👍", sentence(3), "the " * 300]
    rows = [(7 * k - 50, text, "x", 1) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    monkeypatch.setattr(spots, "BUCKET_BYTES", 4000)  # many ranges, so that documents meet across borders
    found = {row["doc_id"]: row for row in spots.compare_edits(docs).collect()}
    assert len(found) == len(rows)
    prints = {}
    for k, (doc_id, text, *_) in enumerate(rows):
        text, other = text or "", rows[k - 1][1] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + other[:third]
        row = found[doc_id]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, row["fingerprint"]) == row["fingerprint"]
        if 0 < k < 30:
            assert row["near_edited"] > 0.35 > 0.1 > row["near_next"]


def test_repeated_and_missing_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 1), (1, "a b", "x", 1), (None, "c", "x", 1)], SCHEMA)
    assert sorted(r["near_next"] for r in spots.compare_edits(docs).collect()) == [0.0, 0.0, 1.0]
    assert spots.compare_edits(docs.limit(0)).count() == 0
    assert [r["near_next"] for r in spots.compare_edits(docs.limit(1)).collect()] == [1.0]
