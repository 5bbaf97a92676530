"""Measures against plain counting, and the verdict on ordinary and broken texts."""

import os
import re
from collections import Counter

from pyspark.sql import functions as F

from clickpath.llm.quality_rules import BANDS, SCRIPTS, band_of, drop_low_quality, main_script, quality_report

#: Made-up texts: repeated lines and windows, symbols, non-ASCII words, blanks of several kinds.
TEXTS = [
    None, "", " \n\n ", "one", "a b c a b c", "a b c\na b c\n\n x\n x\nx", "é é é é", "#*$ %&|<> a#b", "a b c",
    "x\r\nx\r\nx", "a b a b a b a b", " ".join(f"w{i}" for i in range(60)), "one two three " * 400, "y" * 30_000,
    "\n".join(["same line here"] * 60), "A a A a A a",
]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts, repeated, seen, lines = Counter(windows), set(), set(), 0
    for i, w in enumerate(windows):
        if counts[w] > 1:
            repeated |= {i, i + 1, i + 2}
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(repeated), failed


def test_measures_equal_plain_counts(spark, tmp_path):
    rows = [(i, t, None if i % 3 else "en", 1) for i, t in enumerate(TEXTS)] + [(None, "one", "xx", 1), (3, "one", "en", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, kept int").write.parquet(f"{tmp_path}/documents.parquet")
    got = quality_report(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for i, text in enumerate(TEXTS):
        r = by_id[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(text), text
        assert not (r.base_failed and r.kept)


def test_ordinary_texts_stay_and_broken_ones_go(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic = 0")
    judged = quality_report(spark, folder).filter("NOT base_failed").join(labels, "doc_id")
    shares = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[1] > 0.98 and shares[0] < 0.4


def test_broken_texts_go_without_a_known_language(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic = 0")
    docs = spark.read.parquet(f"{folder}/documents.parquet").join(labels, "doc_id").filter("size(split(text, ' ')) > 60")
    for lang in (F.lit(None).cast("string"), F.lit("it")):
        left = drop_low_quality(docs.withColumn("lang", lang)).groupBy("quality").count().collect()
        whole = {r.quality: r["count"] for r in docs.groupBy("quality").count().collect()}
        shares = {r.quality: r["count"] / whole[r.quality] for r in left}
        assert shares[1] > 0.9 and shares.get(0, 0) < 0.4


#: Made up for this test: ordinary prose, and word salad of a few syllables.
RUSSIAN = """Утром мы вышли из дома и долго шли вдоль реки, пока не увидели старый деревянный мост. За ним начинался лес,
где летом собирают грибы и ягоды. Сестра рассказывала о своей новой работе в городской библиотеке, а брат молча нёс тяжёлую
сумку с хлебом, сыром и горячим чаем. К полудню погода испортилась, подул холодный ветер, и пришлось искать укрытие под
широкими ветвями ели. Вечером все вернулись усталые, но довольные прогулкой."""
TURKISH = """Sabah erkenden kalkıp pazara gittik, çünkü taze sebze ve meyve almak istiyorduk. Annem domatesleri dikkatle seçerken
kardeşim balıkçıyla uzun uzun konuştu. Öğleden sonra deniz kenarında yürüdük, güneş batarken eski bir kahvede oturup çay içtik.
Yaşlı garson bize gençliğinde gemilerde nasıl çalıştığını anlattı. Eve döndüğümüzde hava kararmıştı, ama kimse yorgunluktan
şikâyet etmedi. Ertesi gün yağmur yağdığı için evde kalıp kitap okuduk ve eski fotoğraflara baktık."""
SALAD = " ".join(("пра", "ста", "ени", "ого")[i % 4] + ("ние", "ост", "пра")[i // 4 % 3] + ("", "ста", "ени", "ого", "ать")[i % 5] for i in range(60))


def test_bands_by_script(spark):
    rows = [("russian", RUSSIAN, "ru"), ("turkish", TURKISH, None), ("salad", SALAD, "ru")]
    left = drop_low_quality(spark.createDataFrame(rows, "doc_id string, text string, lang string"))
    assert {r.doc_id for r in left.collect()} == {"russian", "turkish"}
    texts = {"latin": "Tiếng Việt", "cyrillic": "Привет, Bob", "greek": "Καλημέρα", "arabic": "مرحبا", "cjk": "こんにちは", "other": "नमस्ते"}
    assert {name: main_script(text.encode()) for name, text in texts.items()} == {name: name for name in SCRIPTS}
    assert main_script("한국어".encode()) == "cjk" and main_script(b"12 #!") == "latin"
    assert band_of("EN", b"") == band_of("en-US", b"") == band_of("en_GB", b"") == BANDS["en"]


def test_filter_keeps_columns(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").withColumn("kept", F.lit("x"))
    left = drop_low_quality(docs)
    assert left.columns == docs.columns and 0 < left.count() < docs.count()
    assert drop_low_quality(docs.limit(0)).count() == 0
