"""Near-duplicate components against a plain comparison of all pairs."""

import random
import re
from itertools import combinations

import pytest

from clickpath.llm.near_duplicates import drop_near_duplicates, near_duplicate_components, near_duplicate_report


def shingles(text, size):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def all_pairs(rows, size):
    """doc_id -> smallest reachable doc_id, by comparing every pair."""
    sets = {}
    for doc_id, text in rows:
        sets[doc_id] = shingles(text, size)
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for x, y in combinations(sets, 2):
        both = len(sets[x] & sets[y])
        if both and 100 * both >= 80 * len(sets[x] | sets[y]):
            a, b = sorted((find(x), find(y)))
            root[b] = a
    return {d: (len(sets[d]), find(d)) for d in sets}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: groups of copies with a few changed words, passages shared by many, odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    passage = " ".join(rng.choices(words, k=40))
    rows = []
    for group in range(60):
        base = rng.choices(words, k=rng.randint(30, 200))
        for _ in range(rng.choice([1, 1, 2, 3, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            text = " ".join(copy)
            rows.append(text + " " + passage if group % 3 == 0 else text.upper() if group % 5 == 0 else text)
    rows += [None, "", " \n\t ", "one", "ONE", "one two", "äé Ö", "äé ö", "a b c d e", "a b c d e", " ".join(words * 20)]
    rng.shuffle(rows)
    return list(enumerate(rows, 100))


@pytest.mark.parametrize("size", [4, 5])
def test_components_equal_all_pairs(spark, texts, size):
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_components(docs, size).collect()}
    assert got == all_pairs(texts, size)


def test_odd_rows(spark):
    text = "the same few words stand in each of these rows"
    rows = [(3, text, 1), (3, text, 1), (None, text, 1), (1, text, 2), (None, None, 1), (7, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicate_components(docs).collect()}
    assert got == {(3, 6, 1, False), (None, 6, None, True), (1, 6, 1, True), (None, 0, None, True), (7, 0, 7, True)}
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.kept) for r in left.collect()) == [(0, 1), (0, 1), (1, 2), (7, 3)]
    repeated = drop_near_duplicates(docs.filter("doc_id = 3"))
    assert repeated.count() == 1
    assert near_duplicate_components(docs.limit(0)).count() == 0


def test_different_texts_with_one_id_both_stay(spark):
    text = "the same few words stand in each of these rows"
    rows = [(1, text), (1, "quite another text that nobody else has here"), (2, text), (1, text), (3, "a third text with its own id and words")]
    left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left)) == sorted([rows[0], rows[1], rows[4]])


def test_report_reads_documents(spark, small):
    report = near_duplicate_report(spark, small)
    assert report.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert report.filter("NOT kept").count() > 0
