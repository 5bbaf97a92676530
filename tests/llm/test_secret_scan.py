"""Known forms against a plain search, entropy spans against a full count per window."""

import hashlib
import random
import re
from collections import Counter
from math import log2

from clickpath.llm import secret_scan
from clickpath.llm.secret_scan import WINDOW, random_stretches, redact_secrets, secret_report, secret_spans

# All credentials below are made up for these tests.
RANDOM_VALUE = "q7Zp2LxV9bTn4KdR8sWm1YcF"
TEXTS = [
    None, "", "password: hunter22 and Token='abc'", 'api_key = "k/9+x.y=zz" APIKEY:zzzzzz', "secret: token: abcdefgh",
    "AKIA" + "Q7" * 8 + " AKIAQ7", "x" + "0123456789abcdef" * 2 + "g", "passwd=secret=abcdefgh", "ſecret=abcdefgh toKen=12345678",
    f"äö {RANDOM_VALUE} end", "the 123e4567-e89b-12d3-a456-426614174000 id", "AKIAAKIA" + "A1" * 9, "deadbeef" * 5_000, f"token={RANDOM_VALUE}",
]


def plain(text):
    text = text or ""
    assign = r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", *m.span()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


def joined(spans):
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def test_report_equals_plain_search(spark, tmp_path):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, spans int").write.parquet(f"{tmp_path}/documents.parquet")
    got = secret_report(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        base = plain(TEXTS[r.doc_id])
        counts = Counter(k for k, _, _ in base)
        assert (r.n_assign, r.n_access, r.n_hex) == (counts["assign"], counts["access"], counts["hex"])
        assert r.base_sha256 == hashlib.sha256(joined(base).encode()).hexdigest()
        assert set(joined(base).split(",")) - {""} <= set(r.spans.split(","))


def test_windows_equal_full_counts():
    rng = random.Random(4)
    for _ in range(300):
        text = "".join(rng.choices("abcdefgh"[: rng.randint(1, 8)] * 3 + "0123456789", k=rng.randint(1, 90)))
        hot = set()
        for i in range(len(text) - WINDOW + 1):
            counts = Counter(text[i : i + WINDOW]).values()
            if -sum(c / WINDOW * log2(c / WINDOW) for c in counts) >= 2.71:
                hot |= set(range(i, i + WINDOW))
        assert {i for a, b in random_stretches(text, 2.71) for i in range(a, b)} == hot


def test_entropy_finds_unknown_forms_and_passes_over_allowed_ones():
    assert secret_spans(f"äö {RANDOM_VALUE} end") == [("entropy", 3, 3 + len(RANDOM_VALUE))]
    assert secret_spans(f"token={RANDOM_VALUE}") == [("assign", 0, 6 + len(RANDOM_VALUE))]
    for harmless in ("123e4567-e89b-12d3-a456-426614174000", "internationalisierungsbestrebungen", f"EXAMPLE{RANDOM_VALUE}"):
        assert secret_spans(harmless) == []


def test_values_beside_names_paths_and_allowed_parts():
    lower, upper = "k3j9x7q2m5v8b1n4z6c0", "K3J9X7Q2M5V8B1N4Z6C0"
    uuid = "123e4567-e89b-12d3-a456-426614174000"
    for before, value in (
        ("sid=", lower), ("hooks/", lower), ("AUTH=", upper), ("Hooks/v1/", upper), ("docs/example/", lower), ("docs/example/", RANDOM_VALUE),
        (f"users/{uuid}/", lower), ("a/b=", "k3j9x7-q2m5v8-b1n4z6c0"),
    ):
        text = f"see {before}{value} now"
        spans = secret_spans(text)
        assert spans and any(a <= 4 + len(before) and b == len(text) - 4 for _, a, b in spans), text
    for harmless in (f"users/{uuid}", f"id={uuid}", "blog/2024/top-10-ways-to-improve-your-garden", f"docs/EXAMPLE{RANDOM_VALUE}", "a/sha384-" + "q7Zp/2Lx" * 8):
        assert secret_spans(harmless) == [], harmless


def test_redaction(spark):
    rows = [(1, "a token=abcdefgh b", 18, "x"), (2, None, None, "y"), (3, "plain", 5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, source string")
    out = redact_secrets(docs)
    assert out.schema == docs.schema
    assert sorted(map(tuple, out.collect())) == [(1, "a [SECRET] b", 12, "x"), (2, None, None, "y"), (3, "plain", 5, None)]
    assert redact_secrets(docs.limit(0)).count() == 0 and secret_scan.KINDS[:3] == secret_scan.BASE_KINDS
