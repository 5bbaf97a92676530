"""SimHash fingerprints and components against a bit-by-bit count and a comparison of all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from clickpath.llm import simhash_duplicates
from clickpath.llm.simhash_duplicates import simhash_components, simhash_report


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def all_pairs(prints):
    """Place -> smallest place a chain of links reaches, by comparing every pair."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 3:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return [find(i) for i in range(len(prints))]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: groups of copies with a few changed words, short texts and texts without words."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghé", k=5)) for _ in range(2000)]
    rows = [None, "", " \n", "one", "ONE", "one two", "äÉ Ö", "äÉ ö", "one two three", "x\x0by\x1cz", " ".join(words * 30)]
    for _ in range(60):
        base = rng.choices(words, k=rng.randint(3, 300))
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(copy) // 60)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("limit", [4, 1024])
def test_components_equal_all_pairs(spark, texts, limit, monkeypatch):
    monkeypatch.setattr(simhash_duplicates, "GROUP_LIMIT", limit)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash_components(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert got == dict(enumerate(zip(prints, all_pairs(prints))))
    assert len(set(all_pairs(prints))) < len(set(prints))


def test_a_dense_group_is_cut_until_it_fits(spark, monkeypatch):
    """Thousands of fingerprints a few bits around one another, none of them lost."""
    monkeypatch.setattr(simhash_duplicates, "GROUP_LIMIT", 256)
    rng = random.Random(9)
    centre = rng.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for _ in range(2500)}
    prints = sorted(p - 2**64 if p >> 63 else p for p in prints)
    rows = spark.createDataFrame(list(zip(prints, range(len(prints)))), "print long, node long")
    groups = simhash_duplicates._grouped_by_blocks(rows)
    assert groups.groupBy("mask", "key").count().agg({"count": "max"}).first()[0] <= 256
    shared = {}
    for r in groups.collect():
        shared.setdefault((r.mask, r.key), set()).add(r.node)
    together = {pair for nodes in shared.values() for pair in combinations(sorted(nodes), 2)}
    x = np.array(prints, np.int64).view(np.uint64)
    near = np.argwhere(np.triu(np.bitwise_count(x[:, None] ^ x) <= 3, 1))
    assert len(near) > 1000 and {tuple(p) for p in near.tolist()} <= together


def test_odd_rows(spark):
    text = "these rows hold the very same words"
    rows = [(3, text, 1), (3, None, 1), (None, text, 1), (2, text, 2), (9, "", 1), (8, "other words stand here instead", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash_components(docs).collect())
    assert got == [(0, None), (2, 2), (3, 2), (3, 2), (8, 8), (9, 2)]
    assert simhash_components(docs.limit(0)).count() == 0


def test_report_reads_documents(spark, small):
    report = simhash_report(spark, small).collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert {r.doc_id: r.fingerprint for r in report} == {k: f"{plain_fingerprint(t):016x}" for k, t in docs.items()}
