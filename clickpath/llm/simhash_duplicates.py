"""Near-duplicate documents by SimHash, with candidates from shared blocks of bits.

A fingerprint's bit is set where more than half of the text's word shingles
have it set in their hash.  Fingerprints link when at most ``DIFFERING_BITS``
bits differ.  Cut the bits into one block more than that, and two linked
fingerprints agree in a whole block: equal blocks are the join key.

Keys that many fingerprints share, as in a large corpus or among thousands of
near copies, are cut further.  The bits outside the agreed blocks are again
split into blocks, one of which linked fingerprints share too, until no key
has more than ``GROUP_LIMIT`` fingerprints.  That always ends, since few free
bits leave few different fingerprints.  No link is lost on the way, and the
work grows with the number of fingerprints, not with the square of a group.

Inside a group each fingerprint is compared with the others, and only a link
to the smallest one of its cluster is passed on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickpath.llm.word_arrays import text_blocks
from clickpath.operators.graph import connected_components
from clickpath.sources.stored import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42
BITS = 64
ALL_BITS = (1 << BITS) - 1
DIFFERING_BITS = 3
#: Most fingerprints that are compared with each other; a group of more has over ten free bits, enough for another cut.
GROUP_LIMIT = 1024
COMPARED_ROWS = 128
#: Shingle hashes whose bits are counted at once.
HASH_BLOCK = 1 << 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text's shingles, repeats included; zero for a text without words.

    The case of A-Z is ignored.  A text of fewer words has its whole sequence
    as its one shingle.
    """
    words = text.lower().split()  # bytes: only A-Z change, only the space and 0x09-0x0D separate
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    shingles = map(joined.__getitem__, map(slice, starts[: len(words) - last].tolist(), ends[last:].tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8", len(words) - last)
    set_bits = np.zeros(BITS, np.int64)
    for begin in range(0, len(hashes), HASH_BLOCK):
        part = hashes[begin : begin + HASH_BLOCK]
        set_bits += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The :func:`simhash` of each text as a signed 64-bit number; a NULL text counts as empty."""

    def run(texts: pa.Array) -> pa.Array:
        found = [simhash(t, shingle_words) for _, _, block in text_blocks(texts) for t in block]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return F.arrow_udf(run, "long")(text)


def _blocks(free: int, count: int = DIFFERING_BITS + 1) -> list[int]:
    """Masks that split the set bits of ``free`` into ``count`` blocks of about equal size."""
    places = [i for i in range(BITS) if free >> i & 1]
    return [sum(1 << i for i in part.tolist()) for part in np.array_split(places, count)]


def _longer_masks(masks: Column) -> Column:
    """Each mask once with every block of the bits that it leaves free."""

    def run(masks: pa.Array) -> pa.Array:
        agreed, rows = np.unique(masks.to_numpy().view(np.uint64), return_inverse=True)
        longer = np.array([[m | block for block in _blocks(~m & ALL_BITS)] for m in agreed.tolist()], np.uint64)
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * (DIFFERING_BITS + 1)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(longer[rows].ravel().view(np.int64)))

    return F.arrow_udf(run, "array<long>")(masks)


def _cut(rows: DataFrame) -> DataFrame:
    """``rows`` (``mask``, ``print``, ``node``) once per longer mask, with the bits under it as ``key``."""
    longer = rows.select(F.explode(_longer_masks("mask")).alias("mask"), "print", "node")
    return longer.withColumn("key", F.col("mask").bitwiseAND(F.col("print")))


def _grouped_by_blocks(prints: DataFrame) -> DataFrame:
    """``mask``, ``key``, ``print`` and ``node`` such that linked fingerprints share a key of at most ``GROUP_LIMIT`` rows."""
    done = None
    rows = prints.select(F.lit(0).cast("long").alias("mask"), "print", "node")
    while True:
        rows = materialize(_cut(rows), "simhash_blocks")
        sizes = rows.groupBy("mask", "key").count().filter("count > 1")
        small = rows.join(sizes.filter(F.col("count") <= GROUP_LIMIT), ["mask", "key"], "left_semi")
        done = small if done is None else done.unionByName(small)
        large = sizes.filter(F.col("count") > GROUP_LIMIT)
        if large.isEmpty():
            return done
        rows = rows.join(large, ["mask", "key"], "left_semi")


def smallest_linked(prints: np.ndarray) -> np.ndarray:
    """For each fingerprint, the first place in ``prints`` that a chain of links within ``prints`` reaches."""
    near = np.empty((len(prints), len(prints)), bool)
    for begin in range(0, len(prints), COMPARED_ROWS):
        part = slice(begin, begin + COMPARED_ROWS)
        near[part] = np.bitwise_count(prints[part, None] ^ prints) <= DIFFERING_BITS
    first = np.arange(len(prints))
    while True:
        lower = np.where(near, first, len(prints)).min(axis=1)
        lower = lower[lower]
        if np.array_equal(lower, first):
            return first
        first = lower


def _links_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each group, links of its nodes to one node of their cluster."""
    for batch in batches:
        prints, nodes = batch.column(0), batch.column(1)
        values = prints.flatten().to_numpy().view(np.uint64)
        ends = np.cumsum(prints.value_lengths().to_numpy())
        to = np.arange(len(values))
        for begin, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
            to[begin:end] = begin + smallest_linked(values[begin:end])
        src = np.flatnonzero(to != np.arange(len(to)))
        names = nodes.flatten()
        yield pa.RecordBatch.from_arrays([names.take(pa.array(src)), names.take(pa.array(to[src]))], names=["src", "dst"])


def simhash_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a signed number) and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that a chain of links
    reaches, the row's own included.  A text that is NULL or has no words has
    fingerprint zero and links like any other.  Rows that share a ``doc_id``
    are linked by it.  A row without ``doc_id`` can't be named as a partner:
    it has no component and links nothing.  Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")), "simhash_prints")
    named = signed.filter("doc_id IS NOT NULL")
    prints = materialize(named.groupBy("print").agg(F.min("doc_id").alias("node")), "simhash_classes")
    groups = _grouped_by_blocks(prints).groupBy("mask", "key").agg(F.collect_list(F.struct("print", "node")).alias("members"))
    links = groups.select("members.print", "members.node").mapInArrow(_links_in_groups, f"src {id_type}, dst {id_type}")
    repeated = named.groupBy("doc_id").agg(F.min("print").alias("lo"), F.max("print").alias("hi")).filter("lo < hi").select("doc_id")
    same = named.join(repeated, "doc_id").join(prints, "print").select(F.col("doc_id").alias("src"), F.col("node").alias("dst"))
    components = connected_components(links.unionByName(same))
    labels = prints.join(components, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return signed.join(labels, "print", "left").select(
        "doc_id", F.col("print").alias("fingerprint"), F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def simhash_report(spark: SparkSession, folder: str) -> DataFrame:
    """Components of the documents in ``folder``, with fingerprints as 16 lower-case hexadecimal digits."""
    found = simhash_components(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
