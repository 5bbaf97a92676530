"""Document fingerprints by locally consistent parsing.

A text is cut into phrases whose borders depend on a few neighbouring
characters only, so equal passages are cut alike wherever they stand.
Deterministic coin tossing finds the borders: each symbol is labelled with
the lowest bit in which it differs from its left neighbour, and that bit's
value.  A few rounds leave fewer than eight labels, neighbours still differ,
and a phrase begins at each local maximum.  Phrases are named by a hash of
their symbols, and the names are the next level's text.  The fingerprint is a
MinHash of the names of all levels from ``LEAST_LEVEL``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.word_arrays import mix, power_tables

LEAST_LEVEL = 3
SLOTS = 128
BLOCK_CHARS = 250_000
#: Rows handled at once; bounds the memory that a batch of texts takes.
SLICE_ROWS = 400
#: The first toss leaves under 128 labels, these under 14 and 8.
_MORE_TOSSES = 2
_LOWEST_BIT = np.array([0] + [(i & -i).bit_length() - 1 for i in range(1, 256)], np.uint8)

_seeds = np.random.default_rng(9)
_XOR = _seeds.integers(0, 2**32, SLOTS, np.uint32)
_TIMES = _seeds.integers(0, 2**32, SLOTS, np.uint32) | np.uint32(1)
_ONE = np.uint64(1)


def _next_level(symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrase names of the symbol sequences of several texts, and the text of each name."""
    new = np.ones(len(symbols), bool)
    new[1:] = (symbols[1:] != symbols[:-1]) | (owner[1:] != owner[:-1])
    runs = np.flatnonzero(new)
    length = np.diff(np.append(runs, len(symbols))).astype(np.uint64)
    symbols, owner = mix(symbols[runs] + length * np.uint64(0x9E3779B97F4A7C15)), owner[runs]

    first = np.ones(len(symbols), bool)
    first[1:] = owner[1:] != owner[:-1]
    differ = symbols.copy()
    differ[1:] ^= symbols[:-1]
    differ[first] = _ONE
    place = np.bitwise_count((differ & (~differ + _ONE)) - _ONE)
    labels = 2 * place + ((symbols >> place) & _ONE).astype(np.uint8)
    for _ in range(_MORE_TOSSES):
        differ = labels.copy()
        differ[1:] ^= labels[:-1]
        differ[first] = 1
        place = _LOWEST_BIT[differ]
        labels = 2 * place + ((labels >> place) & 1)
    begins = first.copy()
    begins[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:]) & ~first[:-2] & ~first[2:]

    starts = np.flatnonzero(begins)
    powers, inverses = power_tables(len(symbols) + 1)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers[:-1], out=sums[1:])
    names = mix((sums[np.append(starts[1:], len(symbols))] - sums[starts]) * inverses[starts])
    return names, owner[starts]


def _minhash(names: np.ndarray, owner: np.ndarray, texts: int) -> list[str]:
    order = np.argsort(owner, kind="stable")
    names, owner = (names[order] >> np.uint64(16)).astype(np.uint32), owner[order]
    present, starts = np.unique(owner, return_index=True)
    slots = np.empty((len(present), SLOTS), np.uint8)
    for k in range(SLOTS if len(present) else 0):
        hashed = (names ^ _XOR[k]) * _TIMES[k]
        low = np.minimum.reduceat(hashed ^ (hashed >> np.uint32(15)), starts)
        slots[:, k] = (low * np.uint32(0x9E3779B1)) >> np.uint32(24)
    out = [""] * texts
    for text, row in zip(present.tolist(), slots):
        out[text] = row.tobytes().hex()
    return out


def fingerprints(texts: list[str]) -> list[str]:
    """``SLOTS`` bytes in hex for each text; an empty text has an empty fingerprint."""
    out, begin = [], 0
    while begin < len(texts):
        end, held = begin, 0
        while end < len(texts) and (end == begin or held + len(texts[end]) <= BLOCK_CHARS):
            held += len(texts[end])
            end += 1
        part = texts[begin:end]
        symbols = np.frombuffer("".join(part).encode("utf-32-le"), np.uint32).astype(np.uint64)
        owner = np.repeat(np.arange(len(part)), [len(t) for t in part])
        found, level = [], 0
        while len(symbols):
            symbols, owner = _next_level(symbols, owner)
            level += 1
            alone = np.bincount(owner, minlength=len(part))[owner] == 1
            if level >= LEAST_LEVEL:
                found.append((symbols, owner))
            elif alone.any():
                found.append((symbols[alone], owner[alone]))
            symbols, owner = symbols[~alone], owner[~alone]
        names = np.concatenate([np.empty(0, np.uint64), *(f[0] for f in found)])
        owners = np.concatenate([np.empty(0, np.int64), *(f[1] for f in found)])
        out += _minhash(names, owners, len(part))
        begin = end
    return out


def likeness(x: str, y: str) -> float:
    """The share of text that two fingerprints' documents have in common, from 0 to 1; 1 for two empty ones."""
    if not x or not y:
        return float(x == y)
    a, b = (np.frombuffer(bytes.fromhex(s), np.uint8) for s in (x, y))
    similar = max(0.0, ((a == b).mean() - 1 / 256) / (1 - 1 / 256))
    return float(2 * similar / (1 + similar))


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text; NULL counts as empty."""
    return F.arrow_udf(lambda texts: pa.array(fingerprints([t or "" for t in texts.to_pylist()]), pa.string()), "string")(text)


def followed_by_next(docs: DataFrame, parts: int) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``: the text of the next row in descending ``doc_id``, the first after the last.

    ``doc_id`` is a whole number; a NULL one comes last, and rows that share
    one are ordered by text.  Ranges of ids are sorted side by side.  Each
    range also gets the rows that come first in the next range, so texts are
    shuffled once.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("place", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))))
    places = rows.select("place")
    shares = [i / parts for i in range(1, parts)]
    borders = np.unique(np.array(places.approxQuantile("place", shares, 0.1 / parts) if shares else [], np.float64))

    def range_of(ids: pa.Array) -> np.ndarray:
        return np.searchsorted(borders, ids.to_numpy(False).astype(np.float64)).astype(np.int32)

    ranges = places.select("place", F.arrow_udf(lambda ids: pa.array(range_of(ids)), "int")("place").alias("range"))
    firsts = sorted(tuple(r) for r in ranges.groupBy("range").agg(F.max("place")).collect())
    before = {place: firsts[(i + 1) % len(firsts)][0] for i, (_, place) in enumerate(firsts)}

    def sent_to(ids: pa.Array) -> pa.Array:
        lists = [[r, before[i]] if i in before else [r] for r, i in zip(range_of(ids).tolist(), ids.to_pylist())]
        return pa.array(lists, pa.list_(pa.int32()))

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE_ROWS):
                done = []
                for part, ahead, doc_id, text in zip(*(c.to_pylist() for c in batch.slice(begin, SLICE_ROWS).columns)):
                    if held and held[0] == part:
                        done.append((held[1], held[2], text))
                    held = None if ahead else (part, doc_id, text)
                yield _pairs(done)

    spread = rows.select("*", F.posexplode(F.arrow_udf(sent_to, "array<int>")("place")).alias("ahead", "range"))
    ordered = spread.repartition(parts, "range").sortWithinPartitions("range", "ahead", F.desc("place"), "text")
    return ordered.select("range", "ahead", F.col("doc_id").cast("long"), "text").mapInArrow(
        paired, "doc_id long, text string, next_text string"
    )


def _pairs(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "text": pa.string(), "next_text": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], names=list(kinds))


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """How alike fingerprints are when half of a text is replaced, for every document in ``folder``.

    The last half of each text is replaced by the beginning of the next
    document's.  Both results and the next document are fingerprinted.
    """

    def measured(own: list[str], after: list[str]) -> pa.Array:
        edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(own, after)]
        whole = list(dict.fromkeys(own + after))
        prints = dict(zip(whole, fingerprints(whole)))
        first, second, third = [prints[t] for t in own], fingerprints(edited), [prints[t] for t in after]
        columns = {
            "n_chars": pa.array([len(t) for t in own], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            "fingerprint": pa.array(first, pa.string()),
            "edited_fingerprint": pa.array(second, pa.string()),
            "near_edited": pa.array(map(likeness, first, second), pa.float64()),
            "near_next": pa.array(map(likeness, first, third), pa.float64()),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def run(texts: pa.Array, following: pa.Array) -> pa.Array:
        begins = range(0, max(1, len(texts)), SLICE_ROWS)
        return pa.concat_arrays([measured(*(c.slice(i, SLICE_ROWS).to_pylist() for c in (texts, following))) for i in begins])

    kind = (
        "struct<n_chars: long, edited_sha256: string, fingerprint: string, edited_fingerprint: string, "
        "near_edited: double, near_next: double>"
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = followed_by_next(spark.read.parquet(f"{folder}/documents.parquet"), parts)
    return pairs.select("doc_id", F.arrow_udf(run, kind)("text", "next_text").alias("f")).select("doc_id", "f.*")
