"""The whole pipeline on a few made-up documents: what it drops, hides and encodes."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

from clickpath.llm import byte_pairs
from clickpath.llm.vocabularies import read_vocabulary

#: Common words, since texts of rare ones count as garbled.
WORDS = """the a of and to in is that it was for on are as with his they at be this from have or by one had not but what all were when
we there can an your which their said if do will each about how up out them then she many some so these would other into has more her two
like him see time could no make than first been its who now people my made over did down only way find use may water long little very after""".split()


def test_stages_in_order(spark, tmp_path):
    rng = random.Random(7)
    prose = lambda: " ".join(" ".join(rng.choices(WORDS, k=12)).capitalize() + "." for _ in range(14))
    good = [prose() for _ in range(12)]
    key = "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=16))  # not a real key
    good[3] += f" The key is {key} and no other."
    rows = [(i, t, "en", "web") for i, t in enumerate(good)]
    rows += [(50, good[0] + " Really.", "en", "web"), (1, "Another text. " + prose(), "en", "books"), (60, "spam " * 500, "en", "web"), (61, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.withColumn("n_chars", F.length("text")).write.parquet(f"{tmp_path}/documents.parquet")

    encoded = corpus_pipeline.run(spark, str(tmp_path))
    ranks = read_vocabulary("byte_bpe_multi_50k.tiktoken")
    texts = {r.text for r in encoded.select(byte_pairs.decode(F.col("token_ids"), ranks).alias("text")).collect()}
    whole = {t for _, t, _, _ in rows[:12] + [rows[13]]} - {good[3]}
    assert len(texts - whole) <= 1 and len(texts & whole) >= 10  # the mix may leave out a document, the other source's first
    assert not any(key in t or "spam" in t or t.endswith("Really.") for t in texts)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "near duplicates", "secrets", "source mix", "token ids"]
