"""URL rules looked up in a Bloom filter cascade.

A rule names a host and the beginning of a path; it fits the host, all its
subdomains and all paths that begin so.  The longest rule that fits decides.
Whether a host and path beginning is on a list is answered by a cascade of
Bloom filters: the first holds the listed keys, the second those keys of the
corpus that the first takes for listed, the third the listed keys that the
second catches, and so on until none are left.  For every key of the corpus
the answer is exact, no URL is joined with a list, and the filters' size
follows the lists.
"""

from __future__ import annotations

import hashlib
import re
from math import ceil, log, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.session import checkpoint_dir


class Rule(NamedTuple):
    allow: bool
    host: str
    path: str


#: What the crawl's owner lets in and keeps out.
RULES = (
    Rule(True, "com", "/"),
    Rule(False, "example.com", "/en/"),
    Rule(True, "www.example.com", "/en/"),
    Rule(False, "net", "/es/"),
    Rule(False, "net", "/fr/"),
)

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_PARTS = re.compile(r"://([^/?#]*)([^?#]*)")


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host in lower case and path of a URL; both empty for NULL or a text without ``://``."""
    found = _PARTS.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


def keys_of(host: str, path: str, lengths: list[int]) -> list[str]:
    """Every rule key that would fit: the host or a domain above it, then a path beginning of one of ``lengths``."""
    labels = host.split(".")
    hosts = [".".join(labels[i:]) for i in range(len(labels))] if host else []
    return [h + path[:n] for h in hosts for n in lengths if n <= len(path)]


class Filter(NamedTuple):
    bits: np.ndarray
    size: int
    hashes: int

    def has(self, digests: np.ndarray, level: int) -> np.ndarray:
        """Whether each key may be in the filter."""
        places = _places(digests, level, self.size, self.hashes)
        return ((self.bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1).all(axis=1)


def _digests(keys: list[str | None]) -> np.ndarray:
    """Two 64-bit hashes of each key."""
    joined = b"".join(hashlib.blake2b((k or "").encode(), digest_size=16).digest() for k in keys)
    return np.frombuffer(joined, np.uint64).reshape(-1, 2)


def _places(digests: np.ndarray, level: int, size: int, hashes: int) -> np.ndarray:
    turn = np.arange(1, hashes + 1, dtype=np.uint64) + np.uint64(1000 * level)
    mixed = digests[:, :1] + turn * (digests[:, 1:] | np.uint64(1))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed >> np.uint64(16)) % np.uint64(size)).astype(np.int64)


class Cascade(NamedTuple):
    """Filters of listed and of other keys by turns."""

    filters: tuple[Filter, ...]

    def listed(self, keys: list[str]) -> np.ndarray:
        """Whether each key is listed; exact for the keys the cascade was built over."""
        digests, out = _digests(keys), np.zeros(len(keys), bool)
        undecided = np.arange(len(keys))
        for level, part in enumerate(self.filters):
            passed = part.has(digests[undecided], level)
            out[undecided[~passed]] = level % 2 == 1
            undecided = undecided[passed]
        out[undecided] = len(self.filters) % 2 == 1
        return out


def _filter_of(keys: DataFrame, count: int, level: int, false_share: float) -> Filter:
    """A Bloom filter of the column ``key``; tasks send only the bytes with set bits."""
    size, hashes = max(64, ceil(count * log2(1 / false_share) / log(2))), max(1, round(log2(1 / false_share)))

    def run(batch: pa.Array) -> pa.Array:
        return pa.array(list(_places(_digests(batch.to_pylist()), level, size, hashes)), pa.list_(pa.int64()))

    place = F.explode(F.arrow_udf(run, "array<long>")("key"))
    by_byte = keys.select(place.alias("place")).groupBy(F.expr("place DIV 8").alias("at"))
    found = by_byte.agg(F.bit_or(F.expr("shiftleft(1, CAST(place % 8 AS INT))")).alias("bits")).toArrow()
    bits = np.zeros(size // 8 + 1, np.uint8)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return Filter(bits, size, hashes)


def _caught(part: Filter, level: int) -> Column:
    return F.arrow_udf(lambda keys: pa.array(part.has(_digests(keys.to_pylist()), level)), "boolean")("key")


def build_cascade(listed: DataFrame, corpus: DataFrame) -> Cascade:
    """A cascade that tells the keys of ``listed`` from all others of ``corpus`` (each a column ``key``).

    The first filter lets about as many other keys pass as there are listed
    ones, so all later filters are small.  NULL keys are left out.
    """
    checkpoint_dir(listed.sparkSession)
    held, count = (rows := listed.dropna().distinct().checkpoint()), rows.count()
    if not count:
        return Cascade(())
    keys = corpus.select(F.approx_count_distinct("key")).first()[0]
    filters = [_filter_of(held, count, 0, min(0.5, max(1e-9, count / max(1, keys))))]
    others = corpus.dropna().filter(_caught(filters[0], 0)).distinct().join(held, "key", "left_anti").checkpoint()
    while count := others.count():
        level = len(filters)
        filters.append(_filter_of(others, count, level, 0.5))
        held, others = others, held.filter(_caught(filters[-1], level)).checkpoint()
    return Cascade(tuple(filters))


def url_verdicts(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> Column:
    """``host``, ``path``, ``rule`` and ``verdict`` of the column ``url``, by cascades built over all of ``pages``.

    A URL that no rule fits is allowed.  Rules must have a host and a path.
    """
    spark, lengths = pages.sparkSession, sorted({len(rule.path) for rule in rules})

    def all_keys(urls: pa.Array) -> pa.Array:
        return pa.array([keys_of(*host_and_path(u), lengths) for u in urls.to_pylist()], pa.list_(pa.string()))

    corpus = pages.select(F.explode(F.arrow_udf(all_keys, "array<string>")("url")).alias("key"))
    cascades = {}
    for allow in (True, False):
        keys = [(rule.host + rule.path,) for rule in rules if rule.allow == allow]
        cascades[allow] = build_cascade(spark.createDataFrame(keys, "key string"), corpus)

    def judge(urls: pa.Array) -> pa.Array:
        parts = [host_and_path(u) for u in urls.to_pylist()]
        keys = [keys_of(*p, lengths) for p in parts]
        flat = [k for some in keys for k in some]
        listed = {allow: iter(cascade.listed(flat).tolist()) for allow, cascade in cascades.items()}
        rows = []
        for (host, path), some in zip(parts, keys):
            best, verdict = None, True
            for key in some:
                allow, block = next(listed[True]), next(listed[False])
                if (allow or block) and len(key) > len(best or ""):
                    best, verdict = key, allow
            rows.append({"host": host, "path": path, "rule": best, "verdict": "allow" if verdict else "block"})
        return pa.array(rows, pa.struct([(c, pa.string()) for c in ("host", "path", "rule", "verdict")]))

    return F.arrow_udf(judge, "struct<host: string, path: string, rule: string, verdict: string>")("url")


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of every page in ``folder``."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return pages.select("page_id", url_verdicts(pages).alias("v")).select("page_id", "v.*")
