"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked when the Jaccard similarity of their word-shingle
sets reaches a threshold.  Candidates come from two small collections of
hash groups, ``a`` and ``b``: a table key is a *pair* of one group of each.
``GROUPS`` groups on either side give ``GROUPS`` squared tables from only
twice ``GROUPS`` groups of minhashes.  At similarity 0.8 a pair shares a key
with probability ``(1 - (1 - 0.8**3)**12)**2``, over 0.9996.

Documents with equal sets form one class and take part once.  Among the
members of a key, links are first sought to single partners, a few rounds of
one comparison per class, which joins a large group of copies without
comparing all its pairs.  Then every pair that shares a key and is still in
different components is compared, unless two sketches rule the link out.  The
minhashes' lowest bits estimate the similarity.  The odd sketch has a bit for
whether an odd number of shingles fall on it; two sketches never differ in
more bits than their sets do in shingles, so it rejects without error.  Every
link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.word_arrays import as_bytes, blocks, mix, shingle_sets, text_blocks
from clickpath.operators.graph import connected_components
from clickpath.sources.stored import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
GROUPS = 12
GROUP_HASHES = 3
#: Minhashes whose lowest bits form the sketch; equal bits are expected for (1 + similarity) / 2 of them.
SKETCH_BITS = 128
#: Equal sketch bits below which a pair is ruled out: 5.4 standard deviations under the mean at similarity 0.8.
LEAST_EQUAL_BITS = 97
PARTNER_ROUNDS = 2
#: Size of the odd sketch in 64-bit parts.
ODD_PARTS = 16

_seeds = np.random.default_rng(3)
_XOR = _seeds.integers(0, 2**32, SKETCH_BITS, np.uint32)
_TIMES = _seeds.integers(0, 2**32, SKETCH_BITS, np.uint32) | np.uint32(1)
_GROUP_SALT = _seeds.integers(1, 2**63, (2 * GROUPS, GROUP_HASHES), np.uint64) | np.uint64(1)


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``SKETCH_BITS`` 32-bit minhashes per non-empty set."""
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])))[:-1]
    low = (np.concatenate(sets) >> np.uint64(16)).astype(np.uint32)
    out = np.empty((len(sets), SKETCH_BITS), np.uint32)
    for k in range(SKETCH_BITS):
        hashed = (low ^ _XOR[k]) * _TIMES[k]
        out[:, k] = np.minimum.reduceat(hashed ^ (hashed >> np.uint32(15)), starts)
    return out


def _signatures(size: int):
    """Per row: set size, 128-bit set identity, the two collections of hash groups, sketches."""
    fields = pa.schema(
        [("n_shingles", pa.int64()), ("set_hi", pa.int64()), ("set_lo", pa.int64()), ("a", pa.list_(pa.int64())),
         ("b", pa.list_(pa.int64())), ("sketch_hi", pa.int64()), ("sketch_lo", pa.int64()), ("odd", pa.list_(pa.int64()))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, texts in text_blocks(batch.column(1)):
                sets = shingle_sets(texts, size)
                full = [i for i, s in enumerate(sets) if len(s)]
                n, count = len(sets), np.array([len(s) for s in sets], np.int64)
                identity = np.zeros((n, 2), np.uint64)
                groups = np.zeros((n, 2 * GROUPS), np.uint64)
                sketch = np.zeros((n, 2), np.uint64)
                places = np.concatenate([*sets, np.empty(0, np.uint64)]) % np.uint64(64 * ODD_PARTS)
                places = places.astype(np.int64) + np.repeat(np.arange(n) * 64 * ODD_PARTS, count)
                odd = np.packbits((np.bincount(places, minlength=n * 64 * ODD_PARTS) & 1).astype(np.uint8))
                if full:
                    for i in full:
                        identity[i] = mix(sets[i]).sum(), mix(sets[i] ^ np.uint64(0x5851F42D4C957F2D)).sum()
                    low = minhashes([sets[i] for i in full])
                    bands = low[:, : 2 * GROUPS * GROUP_HASHES].reshape(len(full), 2 * GROUPS, GROUP_HASHES)
                    groups[full] = mix((bands.astype(np.uint64) * _GROUP_SALT).sum(axis=2))
                    sketch[full] = np.packbits((low & 1).astype(np.uint8), axis=1).view(np.uint64)
                offsets = pa.array(np.arange(n + 1, dtype=np.int32) * GROUPS)
                columns = [
                    batch.column(0).slice(begin, end - begin), pa.array(count),
                    *(pa.array(identity[:, k].view(np.int64)) for k in (0, 1)),
                    *(pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(part).ravel().view(np.int64)))
                      for part in (groups[:, :GROUPS], groups[:, GROUPS:])),
                    *(pa.array(np.ascontiguousarray(sketch[:, k]).view(np.int64)) for k in (0, 1)),
                    pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * ODD_PARTS), pa.array(odd.view(np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *fields.names])

    return run


_SIGNATURE = "n_shingles long, set_hi long, set_lo long, a array<long>, b array<long>, sketch_hi long, sketch_lo long, odd array<long>"


def _confirm(size: int, percent: int):
    """Keep the pairs whose full sets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = as_bytes(batch.column(2)), as_bytes(batch.column(3))
            linked = np.zeros(batch.num_rows, bool)
            for begin, end in blocks([a + b for a, b in zip(left, right)]):
                pairs = zip(shingle_sets(left[begin:end], size), shingle_sets(right[begin:end], size))
                for i, (x, y) in enumerate(pairs, begin):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    linked[i] = 100 * both >= percent * (len(x) + len(y) - both)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["src", "dst"]).filter(pa.array(linked))

    return run


def _shared_keys(classes: DataFrame) -> DataFrame:
    """``node``, ``key`` and its two groups' places for every tensored key that two or more classes have.

    A class can share a pair of groups only if it shares each of the two, so
    only groups that occur in several classes are paired.
    """
    groups = classes.select("node", F.posexplode(F.concat("a", "b")).alias("slot", "value"))
    common = groups.groupBy("slot", "value").agg(F.min("node").alias("lo"), F.max("node").alias("hi"))
    common = common.filter("lo < hi").select("slot", "value")
    held = groups.join(common, ["slot", "value"], "left_semi").groupBy("node").agg(F.collect_list(F.struct("slot", "value")).alias("g"))
    sides = [F.filter("g", lambda x: x["slot"] < GROUPS), F.filter("g", lambda x: x["slot"] >= GROUPS)]
    paired = F.flatten(F.transform(sides[0], lambda x: F.transform(sides[1], lambda y: F.struct(
        F.xxhash64(x["value"], y["value"]).alias("key"), x["slot"].alias("slot_a"), (y["slot"] - GROUPS).alias("slot_b")))))
    keys = materialize(held.select("node", F.inline(paired)), "near_duplicate_keys")
    common = keys.groupBy("key").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).filter("lo < hi").select("key")
    return materialize(keys.join(common, "key", "left_semi"), "near_duplicate_shared_keys")


def _one_partner_each(members: DataFrame, turn: int) -> DataFrame:
    """For every class with a key that spans components, one partner from another component."""
    ends = members.groupBy("key").agg(
        F.min(F.struct("component", "node")).alias("lo"), F.max(F.struct("component", "node")).alias("hi")
    ).filter("lo.component < hi.component")
    other = F.when(F.col("component") == F.col("lo.component"), F.col("hi.node")).otherwise(F.col("lo.node"))
    return (
        members.join(ends, "key")
        .groupBy("node")
        .agg(F.min_by(other, F.xxhash64("key", F.lit(turn))).alias("other"))
        .select(F.least("node", "other").alias("src"), F.greatest("node", "other").alias("dst"))
        .distinct()
    )


def _open_members(members: DataFrame) -> DataFrame:
    """Rows of ``members`` whose key spans components."""
    spans = members.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo < hi")
    return members.join(spans.select("key"), "key", "left_semi")


def _bits_apart(column: str, parts: int) -> Column:
    return sum(F.bit_count(F.get(f"x.{column}", i).bitwiseXOR(F.get(f"y.{column}", i))) for i in range(parts))


def _first_shared(side: str) -> Column:
    """Whether the key's group on ``side`` is the first that the pair shares."""
    equal = F.zip_with(f"x.{side}", f"y.{side}", lambda x, y: x == y)
    return F.array_position(equal, True) == F.col(f"x.slot_{side}") + 1


def _all_across_components(members: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Every pair that shares a key, lies in two components and may reach the similarity; each once."""
    rows = _open_members(members).join(
        classes.select("node", "n_shingles", "a", "b", F.array("sketch_hi", "sketch_lo").alias("sketch"), "odd"), "node"
    )
    x, y = rows.alias("x"), rows.alias("y")
    sizes = F.col("x.n_shingles"), F.col("y.n_shingles")
    possible = (
        (F.col("x.key") == F.col("y.key"))
        & (F.col("x.node") < F.col("y.node"))
        & (F.col("x.component") != F.col("y.component"))
        & (100 * F.least(*sizes) >= percent * F.greatest(*sizes))
        & (_bits_apart("sketch", 2) <= SKETCH_BITS - LEAST_EQUAL_BITS)
        & (_bits_apart("odd", ODD_PARTS) * (100 + percent) <= (100 - percent) * (sizes[0] + sizes[1]))
        & _first_shared("a")
        & _first_shared("b")
    )
    return x.join(y, possible).select(F.col("x.node").alias("src"), F.col("y.node").alias("dst"))


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity_percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that a chain of links
    reaches, ``kept`` tells whether it is the row's own.  Rows that share a
    ``doc_id`` count as one document.  A NULL or wordless text has no
    shingles and no links.  A row without ``doc_id`` can't be named as a
    partner: it has no component and is kept.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = materialize(
        docs.mapInArrow(_signatures(shingle_words), f"doc_id {id_type}, {_SIGNATURE}"), "near_duplicate_signatures"
    )
    sets = ["set_hi", "set_lo"]
    linkable = signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first = [F.any_value(c).alias(c) for c in ("n_shingles", "a", "b", "sketch_hi", "sketch_lo", "odd")]
    classes = materialize(linkable.groupBy(*sets).agg(F.min("doc_id").alias("node"), *first), "near_duplicate_classes")
    same = linkable.join(classes.select(*sets, "node"), sets).select(F.col("doc_id").alias("src"), F.col("node").alias("dst"))
    same = same.filter("src != dst").distinct()

    keys = _shared_keys(classes)
    named = keys.select(F.col("node").alias("doc_id")).distinct()
    texts = materialize(docs.join(named, "doc_id", "left_semi"), "near_duplicate_texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        with_src = pairs.join(texts.select(F.col("doc_id").alias("src"), F.col("text").alias("src_text")), "src")
        with_both = with_src.join(texts.select(F.col("doc_id").alias("dst"), F.col("text").alias("dst_text")), "dst")
        check = _confirm(shingle_words, similarity_percent)
        return with_both.select("src", "dst", "src_text", "dst_text").mapInArrow(check, f"src {id_type}, dst {id_type}").distinct()

    links = None
    members = keys.withColumn("component", F.col("node"))
    for turn in range(PARTNER_ROUNDS):
        found = confirmed(_one_partner_each(members, turn))
        links = (found if links is None else links.unionByName(found)).checkpoint()
        labels = connected_components(links)
        members = keys.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    links = links.unionByName(confirmed(_all_across_components(members, classes, similarity_percent))).unionByName(same)
    components = connected_components(links).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles").join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the documents in ``folder``, linked on four-word shingles."""
    return near_duplicate_components(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=4)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest ``doc_id``.

    Different texts that share a ``doc_id``, as after joining corpora, are
    documents of their own.  Of rows that repeat both one stays; rows without
    ``doc_id`` stay.
    """
    document = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    marked = docs.withColumn("_document", document)
    verdicts = near_duplicate_components(marked.select(F.col("_document").alias("doc_id"), "text"))
    verdicts = verdicts.filter("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_document")).agg(
        F.count("*").alias("copies"), F.every("kept").alias("kept")
    )
    judged = materialize(verdicts.filter("copies > 1 OR NOT kept"), "near_duplicate_verdicts")
    left = marked.join(judged.filter("NOT kept"), "_document", "left_anti")
    repeated = judged.filter("kept")
    once = left.join(repeated, "_document", "left_semi").dropDuplicates(["_document"])
    return left.join(repeated, "_document", "left_anti").unionByName(once).select(*docs.columns)
