"""Targets against step-by-step sharing, and the words that the mix takes."""

import random
import re
from collections import defaultdict

from clickpath.llm.source_mixing import mix_sources, mixing_report, repetition_rates


def shared_out(sizes):
    """Targets by sharing 150 % of all words and handing on what exceeds twice a source, until nothing does."""
    names = sorted((n for n in sizes if n is not None)) + [n for n in sizes if n is None]
    weight = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    full, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        unit = left / sum(weight[n] for n in free)
        over = {n for n in free if unit * weight[n] > 2 * sizes[n]}
        if not over:
            return full | {n: unit * weight[n] for n in free}
        full |= {n: 2.0 * sizes[n] for n in over}
        left -= sum(2 * sizes[n] for n in over)
        free -= over
    return full


def test_targets_equal_repeated_sharing(spark):
    rng = random.Random(6)
    for _ in range(6):
        sizes = {f"s{i:02}": rng.choice([0, 1, 7, 100, 5000]) + rng.randint(0, 50) for i in range(rng.randint(1, 14))} | {None: 40, "é": 0}
        rows = [(s, part) for s, n in sizes.items() for part in (n // 2, n - n // 2)]
        got = {r.source: r for r in repetition_rates(spark.createDataFrame(rows, "source string, size long")).collect()}
        for source, target in shared_out(sizes).items():
            assert got[source].source_size == sizes[source]
            assert abs(got[source].target - target) < 1e-6 * (1 + target)


def test_report_and_mix_agree(spark, tmp_path):
    rng = random.Random(8)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), "w " * rng.randint(0, 30), 1) for i in range(3000)]
    rows += [(None, None, None, 1), (7, "b", "w w", 1), (7, "b", "w w", 1), (None, "empty", "\x1c \t", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    report = [mixing_report(spark, str(tmp_path)).collect() for _ in range(2)]
    assert sorted(map(str, report[0])) == sorted(map(str, report[1])) and len(report[0]) == len(rows)
    taken, target = defaultdict(int), {}
    for r in report[0]:
        taken[r.source_size, r.target] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    for (_, want), got in taken.items():
        assert abs(got - want) <= 0.1 * want + 2
    mixed = mix_sources(spark.read.parquet(f"{tmp_path}/documents.parquet"))
    assert mixed.schema == docs.schema
    words = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in mixed.collect())
    assert words == sum(taken.values())


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix_sources(docs).count() == 0
