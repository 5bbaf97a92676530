"""The label model on votes with known rates, and held-out quality on the labelled documents."""

import os

import numpy as np
from pyspark.sql import functions as F

from clickpath.llm.toxicity import fit, posterior_labels, toxicity, toxicity_report


def test_label_model_recovers_labels_from_votes_alone():
    rng = np.random.default_rng(1)
    label = rng.random(4000) < 0.2
    rates = [(0.7, 0.05), (0.6, 0.02), (0.8, 0.1), (0.5, 0.03), (0.65, 0.04), (0.1, 0.1)]
    votes = np.stack([np.where(label, rng.random(4000) < yes, rng.random(4000) < no) for yes, no in rates], axis=1)
    votes = np.column_stack([votes, votes[:, 5], votes[:, 5]])  # three voters that repeat each other
    assert ((posterior_labels(votes) > 0.5) == label).mean() > 0.95


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    report = toxicity_report(spark, folder)
    assert report.columns == ["doc_id", "held_out", "score", "predicted"]
    counts = {tuple(r[:2]): r[2] for r in report.filter("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.6 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) < 0.01 * counts[0, 0]


def test_odd_rows(spark):
    rows = [(1, "a b", 0, "x"), (1, "a b", 0, "x"), (None, None, None, "x"), (2, "", 1, None), (3, "é " * 90_000, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    for labelled in (docs, docs.filter("toxic = 0"), docs.limit(0)):
        scores = docs.select(toxicity(F.col("text"), fit(labelled)).alias("s")).collect()
        assert len(scores) == 5 and all(0 <= r.s <= 1 for r in scores)
