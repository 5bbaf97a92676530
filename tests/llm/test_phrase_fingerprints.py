"""Fingerprints of equal, edited and unrelated texts, and the pairing with the next document."""

import hashlib
import random

from clickpath.llm.phrase_fingerprints import _next_level, fingerprint_report, fingerprints, followed_by_next, likeness

import numpy as np


def prose(rng, size):
    """Made-up prose."""
    return " ".join("".join(rng.choices(["the", "an", "er", "ing", "ou", "st", "é", "tion"], k=rng.randint(1, 4))) for _ in range(size))


def test_equal_passages_share_their_phrases_at_any_offset():
    rng = random.Random(3)
    passage = prose(rng, 300)
    names = []
    for lead in ("", "x", "some other words before it "):
        symbols = np.array([ord(c) for c in lead + passage], np.uint64)
        owner = np.zeros(len(symbols), np.int64)
        for _ in range(3):
            symbols, owner = _next_level(symbols, owner)
        names.append(set(symbols.tolist()))
    assert len(names[0] & names[1] & names[2]) > 0.85 * len(names[0])


def test_likeness_follows_the_shared_text():
    rng = random.Random(4)
    near, far = [], []
    for _ in range(40):
        a, b = prose(rng, 400), prose(rng, 400)
        x, y, z, again = fingerprints([a, a[: len(a) // 2] + b[: len(a) // 2], b, a])
        assert x == again and likeness(x, again) == 1.0
        near.append(likeness(x, y))
        far.append(likeness(x, z))
    assert min(near) > max(far) and 0.35 < sum(near) / 40 < 0.65
    odd = fingerprints(["", "a", "b", "a" * 5000, "a" * 5000 + "b", "ab" * 9000, ""])
    assert odd[0] == odd[6] == "" and len(set(odd)) == 6 and likeness("", odd[1]) == 0 and likeness("", "") == 1


def test_next_document(spark):
    rng = random.Random(5)
    rows = [(i, f"text {i}", 1) for i in rng.sample(range(-50, 5000), 400)] + [(7, "b", 1), (7, "a", 1), (None, None, 1), (None, "z", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int").repartition(7)
    order = sorted(((i, t or "") for i, t, _ in rows), key=lambda r: (-(r[0] if r[0] is not None else -(2**63)), r[1]))
    want = sorted(((*r, n[1]) for r, n in zip(order, order[1:] + order[:1])), key=str)
    for parts in (1, 5, 40):
        assert sorted(map(tuple, followed_by_next(docs, parts).collect()), key=str) == want
    alone = followed_by_next(docs.filter("text = 'z'"), 3).collect()
    assert [tuple(r) for r in alone] == [(None, "z", "z")] and followed_by_next(docs.limit(0), 3).count() == 0


def test_report(spark, small):
    docs = sorted(((r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()), reverse=True)
    edited = {i: t[: len(t) - len(t) // 2] + n[: len(t) // 2] for (i, t), (_, n) in zip(docs, docs[1:] + docs[:1])}
    got = fingerprint_report(spark, small).collect()
    assert {r.doc_id: r.edited_sha256 for r in got} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in edited.items()}
    long = [r for r in got if r.n_chars > 1000]
    assert sum(r.near_edited > r.near_next for r in long) > 0.95 * len(long)
