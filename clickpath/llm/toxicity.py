"""Toxicity scores from weak supervision.

Many weak voters judge each document: lexicons of whole words or of word
beginnings of one length, mined from labelled rows, and two patterns of
shouting.  A lexicon never votes on the rows it was mined from.  A generative label model sees only their votes.  It
estimates how often each voter is right for toxic and for other documents,
and which voters err together, and turns the votes into the probability of
each label.  A linear classifier learns these posterior labels from
hashed words and word beginnings, and scores every document.

The model is fitted on the driver from at most about ``TRAINING_ROWS``
labelled documents, drawn by a hash of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.word_arrays import WordBlock, text_blocks

TRAINING_ROWS = 12_000
#: Word beginnings in bytes; 0 is the whole word.
BEGINNINGS = (0, 4, 6, 8)
BUCKETS = 1 << 20
#: Parts of the labelled rows; lexicons that vote on one are mined from the others.
PARTS = 4
#: Each kind's terms are dealt to so many lexicons.
LEXICONS = 3
#: A lexicon votes for toxicity from so many terms on.
VOTE_TERMS = (1,)
#: Log-likelihood ratio from which a feature is no accident among a million.
LEAST_EVIDENCE = 12.0
#: Least share of toxic rows among those that have a telling feature.
LEAST_SHARE = 0.7
PENALTY = 1e-3
STEPS = 300


class Model(NamedTuple):
    """Weights by hashed feature, and the score's offset."""

    weights: np.ndarray
    offset: float


def _features(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text, one after the other, and how many each text has."""
    owner = np.repeat(np.arange(len(block.counts)), block.counts)
    keys = []
    for kind, size in enumerate(BEGINNINGS):
        long = block.ends - block.starts >= size
        ends = block.starts[long] + size if size else block.ends[long]
        hashed = block.span_hashes(block.starts[long], ends, lower=True) % np.uint64(BUCKETS // len(BEGINNINGS))
        keys.append(owner[long] * BUCKETS + kind * (BUCKETS // len(BEGINNINGS)) + hashed.astype(np.int64))
    keys = np.unique(np.concatenate(keys))
    return (keys % BUCKETS).astype(np.int32), np.bincount(keys // BUCKETS, minlength=len(block.counts))


def _shouting(block: WordBlock) -> np.ndarray:
    """Two votes per text: mostly capitals, and many exclamation marks."""
    capitals = block.total((block.data >= 65) & (block.data <= 90))
    small = block.total((block.data >= 97) & (block.data <= 122))
    marks = block.total(block.data == 33)
    return np.stack([capitals > small, 10 * marks > np.maximum(block.counts, 10)], axis=1)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end, texts in text_blocks(batch.column(0)):
            block = WordBlock(texts)
            features, sizes = _features(block)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(features))
            shouts = _shouting(block)
            columns = [batch.column(1).slice(begin, end - begin), lists, *(pa.array(shouts[:, k]) for k in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, names=["toxic", "features", "capitals", "marks"])


def telling_features(features: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Which buckets occur mostly in toxic rows, and more than chance allows; ``weight`` is each occurrence's label, from 0 to 1."""
    seen = np.bincount(features, minlength=BUCKETS)
    toxic = np.bincount(features, weight, minlength=BUCKETS)
    share, among = np.clip(weight.mean(), 1e-6, 1 - 1e-6), np.clip(toxic / np.maximum(seen, 1), 1e-9, 1 - 1e-9)
    evidence = toxic * np.log(among / share) + (seen - toxic) * np.log((1 - among) / (1 - share))
    return (among >= np.maximum(share, LEAST_SHARE)) & (evidence >= LEAST_EVIDENCE)


def lexicon_votes(features: np.ndarray, sizes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """One column of votes (True: toxic) for each kind of feature, lexicon and number of terms."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    part = owner % PARTS
    known = np.zeros(len(features), bool)
    for p in range(PARTS):
        others = part != p
        known |= ~others & telling_features(features[others], toxic[owner[others]].astype(float))[features]
    lexicon = features // (BUCKETS // len(BEGINNINGS)) * LEXICONS + features % LEXICONS
    votes = []
    for n in range(LEXICONS * len(BEGINNINGS)):
        hits = np.bincount(owner[known & (lexicon == n)], minlength=len(sizes))
        votes += [hits >= least for least in VOTE_TERMS]
    return np.stack(votes, axis=1)


def posterior_labels(votes: np.ndarray, rounds: int = 40) -> np.ndarray:
    """The probability that each row is positive, from its votes alone.

    Expectation maximisation over the share of positives and each voter's
    rates of positive votes in both classes.  Voters whose errors go together
    repeat each other: a voter's evidence is divided by one plus the sum of
    its positive error correlations.
    """
    label = 0.02 + 0.96 * (votes.sum(axis=1) >= 2)
    votes = votes.astype(float)
    share = np.ones(votes.shape[1])
    for turn in range(rounds):
        prior = np.clip(label.mean(), 0.001, 0.999)
        yes = (label @ votes + 0.5) / (label.sum() + 1)
        no = ((1 - label) @ votes + 0.5) / ((1 - label).sum() + 1)
        if turn >= 5:
            errors = votes - label[:, None] * yes - (1 - label)[:, None] * no
            spread = errors.std(axis=0) + 1e-9
            together = (errors - errors.mean(axis=0)).T @ (errors - errors.mean(axis=0)) / len(votes) / np.outer(spread, spread)
            share = 1 / (1 + np.clip(together - np.eye(len(spread)), 0, 1).sum(axis=0))
        evidence = votes * np.log(yes / no) + (1 - votes) * np.log((1 - yes) / (1 - no))
        label = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + evidence @ share, -30, 30)))
    return label


def fit_linear(features: np.ndarray, sizes: np.ndarray, label: np.ndarray) -> Model:
    """Logistic regression on the presence of telling features, by gradient steps with momentum."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    told = telling_features(features, label[owner])[features]
    used, column = np.unique(features[told], return_inverse=True)
    owner, weights = owner[told], np.zeros(len(used) + 1)
    weights[-1] = np.log(label.mean() / (1 - label.mean()))
    speed, squares = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        score = np.bincount(owner, weights[column], len(sizes)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - label) / len(sizes)
        slope = np.append(np.bincount(column, error[owner], len(used)) + PENALTY / 10 * weights[:-1], error.sum())
        speed = 0.9 * speed + 0.1 * slope
        squares = 0.99 * squares + 0.01 * slope**2
        weights -= 0.05 * speed / (1 - 0.9**step) / (np.sqrt(squares / (1 - 0.99**step)) + 1e-9)
    table = np.zeros(BUCKETS, np.float32)
    table[used] = weights[:-1]
    return Model(table, float(weights[-1]))


def fit(labelled: DataFrame, most_rows: int = TRAINING_ROWS) -> Model:
    """A model from ``labelled`` (``doc_id``, ``text``, ``toxic``); rows without a label are left out.

    Without both labels in the rows, every score is the share of toxic ones.
    """
    rows = labelled.filter("toxic IS NOT NULL")
    share = min(1.0, most_rows / max(1, rows.select("doc_id").count()))
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(17), "doc_id"), 11) < F.lit(int(share * 2**53))
    found = rows.filter(drawn).select("text", (F.col("toxic") > 0).alias("toxic"))
    sample = found.mapInArrow(_training_rows, "toxic boolean, features array<int>, capitals boolean, marks boolean").toArrow()
    sample = sample.combine_chunks()
    toxic = np.array(sample["toxic"].to_pylist(), bool)
    if not toxic.any() or toxic.all():
        return Model(np.zeros(BUCKETS, np.float32), float(np.log((toxic.sum() + 0.5) / ((~toxic).sum() + 0.5))))
    lists = sample["features"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(False).astype(np.int64)
    features = lists.flatten().to_numpy(False)
    patterns = np.stack([np.array(sample[c].to_pylist(), bool) for c in ("capitals", "marks")], axis=1)
    label = posterior_labels(np.concatenate([lexicon_votes(features, sizes, toxic), patterns], axis=1))
    return fit_linear(features, sizes, label)


def toxicity(text: Column, model: Model) -> Column:
    """The probability that each text is toxic; an empty or NULL one gets that of a text without words."""

    def run(texts: pa.Array) -> pa.Array:
        scores = [np.empty(0)]
        for _, _, block in text_blocks(texts):
            features, sizes = _features(WordBlock(block))
            owner = np.repeat(np.arange(len(sizes)), sizes)
            score = np.bincount(owner, model.weights[features], len(sizes)) + model.offset
            scores.append(1 / (1 + np.exp(-np.clip(score, -30, 30))))
        return pa.array(np.concatenate(scores))

    return F.arrow_udf(run, "double")(text)


def held_out(doc_id: Column) -> Column:
    """One document in five, whose labels are never used."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict of every document in ``folder``, by a model of the labels outside the held-out part."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").filter(~held_out(F.col("doc_id")))
    model = fit(docs.join(labels, "doc_id"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
