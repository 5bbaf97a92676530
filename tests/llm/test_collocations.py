"""Collocations against a plain count of every phrase, and the arithmetic of scores."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpath.llm import collocations as module
from clickpath.llm.collocations import collocation_report, collocations, tile_counts, weakest_cut


def plain(rows, least, top, longest=5):
    """(lang, text) rows -> result rows, by counting every phrase."""
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i : i + size])] += 1
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = set()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                covered |= {q for i in range(len(p) - size + 1) if f[q := p[i : i + size]] <= a}
        ranked = []
        for p, a in candidates.items():
            if p not in covered:
                score, cut = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts in which some words often follow each other, with odd rows."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(150)]
    phrases = [rng.choices(words, k=rng.randint(2, 7)) for _ in range(40)]
    rows = [(None, None), ("en", ""), ("", "x y x y x y"), ("en", ",.;"), ("en", "a"), ("en", "ha " * 3000), ("und", "ha ha\x0bha\x1cha")]
    for _ in range(500):
        parts = []
        for _ in range(rng.randint(1, 30)):
            parts += rng.choice(phrases) if rng.random() < 0.5 else rng.choices(words, k=2)
            parts[-1] += rng.choice(["", "", "", ",", " .", "\n", "\t"])
        text = " ".join(parts)
        rows.append((rng.choice(["en", "en", "de", None]), text.title() if rng.random() < 0.1 else text))
    return rows


@pytest.mark.parametrize("ranked, top", [(1 << 17, 2000), (1 << 17, 30), (40, 2000)])
def test_equals_plain_count(spark, texts, ranked, top, monkeypatch):
    """Also with fewer numbers than frequent phrases, where hashes stand in for the rest."""
    monkeypatch.setattr(module, "RANKED", ranked)
    docs = spark.createDataFrame([(*r, 1) for r in texts], "lang string, text string, n int").repartition(4)
    found = collocations(docs, least_count=12, top=top)
    assert sorted(map(tuple, found.collect())) == plain(texts, 12, top)


def test_tables_without_phrases(spark, texts):
    docs = spark.createDataFrame(texts, "lang string, text string")
    assert collocations(docs.limit(0)).count() == 0
    assert collocations(docs.filter("text = 'a'")).count() == 0
    assert collocations(docs, least_count=10**6).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_tiles_count_every_pair(monkeypatch):
    monkeypatch.setattr(module, "RANKED", 5000)
    rng = np.random.default_rng(1)
    left = np.concatenate([rng.zipf(1.3, 300_000) % 9000, rng.integers(2**62, 2**62 + 50, 1000)])
    right = np.concatenate([rng.zipf(1.3, 300_000) % 9000, rng.integers(0, 50, 1000)])
    got = Counter()
    for a, b, n in tile_counts(left, right):
        for key in zip(a.tolist(), b.tolist(), n.tolist()):
            assert key[:2] not in got
            got[key[:2]] = key[2]
    assert got == Counter(zip(left.tolist(), right.tolist()))


def test_scores_are_exact_past_64_bits(spark):
    a, n = 10**13 + 7, 10**16 + 9
    rows = [(a, n, [a + 3, a + 1], [a + 1, a + 5]), (100, 1000, [200, 100], [100, 200])]
    cut = weakest_cut(*map(F.col, ["a", "n", "firsts", "rests"]))
    got = spark.createDataFrame(rows, "a long, n long, firsts array<long>, rests array<long>").select(cut.alias("c")).collect()
    for (a, n, firsts, rests), r in zip(rows, got):
        want = min((1000 * a * n // (x * y), k, x, y) for k, (x, y) in enumerate(zip(firsts, rests[::-1]), 1))
        assert tuple(r.c) == want


def test_report_reads_documents(spark, small):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    assert sorted(map(tuple, collocation_report(spark, small).collect())) == plain(rows, 100, 2000)
