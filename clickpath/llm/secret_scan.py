"""Finding secrets: known forms, and random-looking strings by sliding-window entropy.

Known forms are assignments to a secret's name, access key ids and long hex
numbers.  Other long strings are tested by the Shannon entropy of each
window of ``WINDOW`` characters, against a limit for the string's character
class.  Moving the window by one character changes two counts, so a string
is scanned in time linear in its length.  Names, paths and values often
stand in one string, so each value in it is also tested by its own class.
Only the parts on an allow-list are passed over, not what stands beside them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "entropy")
BASE_KINDS = KINDS[:3]

ASSIGNMENT = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
LEAST_VALUE = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_NUMBER = re.compile(r"[0-9a-f]{24,}")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
#: Character classes from narrow to wide, and the bits per character from which a window looks random.
CLASSES = (
    (re.compile(r"(?=[0-9]*[A-Fa-f])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]+"), 3.0),
    (re.compile(r"(?=.*[0-9])(?=.*[a-z])[0-9a-z_-]+|(?=.*[0-9])(?=.*[A-Z])[0-9A-Z_-]+"), 3.5),
    (re.compile(r"(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).+"), 3.7),
)
#: Parts of a string between these are values of their own, though base64 has them too.
VALUE = re.compile(r"[^/=+]{%d,}" % WINDOW)
UNBROKEN = re.compile(r"[A-Za-z0-9]{%d,}" % WINDOW)
#: Words of letters and digits, as random values have them and titles in addresses (``top-10-ways-to-rest``) hardly do.
MIXED_WORD = re.compile(r"(?<![A-Za-z0-9])(?:[A-Za-z]+[0-9]|[0-9]+[A-Za-z])[A-Za-z0-9]*")


def _value_with(marks: str) -> re.Pattern:
    """A whole value that contains one of ``marks`` in any case."""
    return re.compile(rf"(?i)(?<![^/=+])(?=[^/=+]*?(?:{marks}))[^/=+]+")


#: Parts that look random and are no secrets.
ALLOWED = (
    re.compile(r"(?<![0-9A-Za-z])[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![0-9A-Za-z])"),  # UUIDs
    # Integrity values of web resources.
    re.compile(r"(?<![0-9A-Za-z])(?:sha256-[A-Za-z0-9+/]{43}=|sha384-[A-Za-z0-9+/]{64}|sha512-[A-Za-z0-9+/]{86}==)(?![A-Za-z0-9+/=])"),
    re.compile(r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"),  # the sample key of AWS's manuals
    _value_with("example|placeholder|your[_-]?(?:key|token|secret)"),
    _value_with("0123456789|abcdefghij"),  # alphabets and counting
)

_C_LOG_C = [0.0] + [c * log2(c) for c in range(1, WINDOW + 1)]


def random_stretches(text: str, least_bits: float) -> Iterator[tuple[int, int]]:
    """Stretches of ``text`` covered by windows of at least ``least_bits`` entropy per character."""
    most = WINDOW * (log2(WINDOW) - least_bits)
    counts: dict[str, int] = {}
    total, begin, end = 0.0, -1, -1
    for i, char in enumerate(text):
        held = counts.get(char, 0)
        counts[char] = held + 1
        total += _C_LOG_C[held + 1] - _C_LOG_C[held]
        if i >= WINDOW - 1:
            if total <= most:
                if begin >= 0 and i - WINDOW + 1 > end:
                    yield begin, end
                    begin = -1
                begin, end = (i - WINDOW + 1 if begin < 0 else begin), i + 1
            gone = text[i - WINDOW + 1]
            held = counts[gone]
            counts[gone] = held - 1
            total += _C_LOG_C[held - 1] - _C_LOG_C[held]
    if begin >= 0:
        yield begin, end


def _merged(spans: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Overlapping and touching spans as one, in order."""
    begin = end = -1
    for start, stop in sorted(spans):
        if start > end:
            if begin >= 0:
                yield begin, end
            begin = start
        end = max(end, stop)
    if begin >= 0:
        yield begin, end


def _parts(text: str) -> Iterator[tuple[int, str]]:
    """``text``, the values in it and their unbroken stretches of letters and digits, each with its place."""
    yield 0, text
    for m in VALUE.finditer(text):
        if len(m[0]) < len(text) and 2 * sum(len(w) for w in MIXED_WORD.findall(m[0])) >= len(m[0]):
            yield m.start(), m[0]
    for m in UNBROKEN.finditer(text):
        if len(m[0]) < len(text):
            yield m.start(), m[0]


def random_spans(text: str, allowed: tuple[re.Pattern, ...] = ALLOWED) -> Iterator[tuple[int, int]]:
    """Random-looking stretches of ``text``, outside the parts that ``allowed`` matches."""
    for run in CANDIDATE.finditer(text):
        harmless = _merged(m.span() for form in allowed for m in form.finditer(run[0]))
        at, found = 0, []
        for begin, end in chain(harmless, [(len(run[0]), len(run[0]))]):
            for place, part in _parts(run[0][at:begin]) if begin - at >= WINDOW else ():
                limit = next((bits for form, bits in CLASSES if form.fullmatch(part)), None)
                if limit is not None:
                    place += run.start() + at
                    found += [(place + a, place + b) for a, b in random_stretches(part, limit)]
            at = end
        yield from _merged(found)


def secret_spans(text: str, allowed: tuple[re.Pattern, ...] = ALLOWED) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each secret by start, then kind; random strings inside a known form count once."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEX_NUMBER.finditer(text)]
    known = sorted(found, key=lambda s: s[1])
    place, covered = 0, 0
    for begin, end in random_spans(text, allowed):
        while place < len(known) and known[place][1] <= begin:
            covered = max(covered, known[place][2])
            place += 1
        if end > covered:
            found.append(("entropy", begin, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_secrets(text: Column) -> Column:
    """Secrets of each text as an array of ``kind``, ``start`` and ``end`` (code points, end exclusive); NULL has none."""

    def run(texts: pa.Array) -> pa.Array:
        spans = ([dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t or "")] for t in texts.to_pylist())
        return pa.array(spans, _SPANS)

    return F.arrow_udf(run, "array<struct<kind: string, start: int, end: int>>")(text)


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with ``mark`` in place of each secret in ``text``; ``n_chars``, where present, follows the new text.

    Overlapping secrets become one mark.  A NULL text stays NULL.
    """

    def cleaned(text: str | None) -> str | None:
        parts, done = [], 0
        for _, begin, end in secret_spans(text or ""):
            if begin >= done:
                parts += [text[done:begin], mark]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(map(cleaned, texts.to_pylist()), pa.string())

    out = docs.withColumn("text", F.arrow_udf(run, "string")(F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.char_length("text")).otherwise(F.col("n_chars")).cast(kind))
    return out


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document in ``folder``: counts per known form, a digest of those spans, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", find_secrets(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return docs.select("doc_id", *map(_count, BASE_KINDS), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))
