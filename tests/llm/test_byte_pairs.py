"""Encoding against a public BPE library, and exact round trips."""

import hashlib
import random
import tracemalloc

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from clickpath.llm import byte_pairs
from clickpath.llm.vocabularies import read_vocabulary

#: Made-up texts with runs, mixed scripts, odd spaces and a very long word.
TEXTS = [
    None, "", " ", "  \n\t x", "aaaaaaaaaaaaaaaaaaaaaa", "don't DON'T we'll", "naïve Übergröße 漢字かな 😀👍🏽", "a b c\x1cd",
    "x=1;\r\n\r\n  y = 22222222", "<|endoftext|>", "ab" * 40_000, "the cat sat on the mat " * 500,
]


@pytest.fixture(scope="module")
def ranks():
    return read_vocabulary("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=byte_pairs.PIECE.pattern, mergeable_ranks=byte_pairs.parse_ranks(ranks), special_tokens={})


def test_ids_equal_the_library(ranks, library):
    rng = random.Random(2)
    letters = ["ab", "aab ", "the in", "étè ", "  \n\t", " .,!?-'", "0123 ", "aeioustrn", "漢字か ", "̀e😀"]
    texts = ["".join(rng.choices(rng.choice(letters), k=rng.randint(1, 80))) for _ in range(3000)]
    for most in (400_000, 50):
        transducer = byte_pairs.Transducer(byte_pairs.parse_ranks(ranks), most_steps=most, most_pieces=most)
        for text in [t or "" for t in TEXTS] + texts[: most * 10]:
            assert np.frombuffer(transducer.encode(text), "<u4").tolist() == library.encode_ordinary(text), text[:80]


def test_remembered_steps_take_little_memory(ranks):
    rng, transducer = random.Random(3), byte_pairs.Transducer(byte_pairs.parse_ranks(ranks), most_pieces=1)
    tracemalloc.start()
    transducer.encode(" ".join("".join(rng.choices("aeioustrn", k=9)) for _ in range(5000)))
    used = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert used < 540 * transducer.steps


def test_columns_round_trip(spark, ranks, library):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "n int, text string").repartition(3)
    encoded = docs.withColumn("ids", byte_pairs.encode(F.col("text"), ranks))
    for row in encoded.withColumn("back", byte_pairs.decode(F.col("ids"), ranks)).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert row.back == (row.text or "")
    missing = spark.createDataFrame([(None,)], "ids array<int>").select(byte_pairs.decode(F.col("ids"), ranks))
    assert missing.first()[0] is None


def test_stream_gives_whole_characters():
    tokens = [b"a", b"\xf0\x9f", b"\x98", b"\x80b", b"\xff", b"\xc3"]
    assert list(byte_pairs.stream_text([0, 1, 2, 3, 4, 0, 5], tokens)) == ["a", "😀b", "�", "a", "�"]


def test_report(spark, tmp_path, library):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "twice", "x"), (1, "", "y")]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, byte_pairs.encoding_report(spark, str(tmp_path)).collect()), key=str)
    want = []
    for doc_id, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        digests = (hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), (text or "").encode()))
        want.append((doc_id, len(ids), *digests))
    assert got == sorted(want, key=str)
