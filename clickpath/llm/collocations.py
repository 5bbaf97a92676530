"""Collocations: phrases whose words stand together more often than chance, mined by direct-address tiles.

Words get numbers by falling frequency, so a pair of neighbours is a cell of
a square table.  The table is cut into tiles.  Where frequent words meet,
tiles are full and counted by address; the sparse tiles are counted as sorted
coordinates.  Frequent pairs are numbered by frequency again, and two
overlapping ones make the next longer phrase, counted by the same step.

A phrase is never more frequent than its parts, so only frequent parts are
looked at again, and no phrase that reaches the count is lost.  The tables
sent to tasks have fixed sizes: numbers for the ``RANKED`` most frequent
phrases of each length, and a bitmap that rules out nearly all infrequent
others.  Frequent phrases beyond them keep a 62-bit hash as their number and
are counted as coordinates.

The corpus is read twice.  The second time it is stored as numbers, which the
longer phrases are counted from.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickpath.llm.word_arrays import WordBlock, mix, text_blocks
from clickpath.sources.stored import materialize

LONGEST = 5
LEAST_COUNT = 100
#: A phrase is dropped where a longer one has at least this share of its occurrences.
COVERED_PERCENT = 100
TOP = 2000
UNKNOWN_LANGUAGE = "und"

#: Phrases of each length that get numbers by frequency.
RANKED = 1 << 17
#: Side of a tile, and the pairs from which on it is counted by address.
TILE = 1 << 10
DENSE_PAIRS = TILE * TILE // 16
#: Size of the bitmap of frequent phrases without such a number, as a power of two.
BITMAP_POWER = 25
#: Words or pairs that a task holds before it counts them.
HELD = 1 << 20
#: Places of the corpus in one stored row; the longest phrase from the last of them reaches into the overlap.
ROW_PLACES = 512
#: Rows looked at together.
SLICE_ROWS = 512
BREAK = -1

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
_IS_WORD = ~_ENDS_PIECE
_IS_WORD[list(b" \t")] = False
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
Batches = Iterator[pa.RecordBatch]


def pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of phrase numbers."""
    return mix(mix(left.view(np.uint64) * _LEFT) + right.view(np.uint64) * _RIGHT)


@dataclass(frozen=True)
class Numbers:
    """Numbers of the frequent words, or of the frequent phrases of one length, by their 64-bit hash."""

    hashes: np.ndarray
    ranks: np.ndarray
    bitmap: np.ndarray | None

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The rank, a number made of the hash where the phrase is frequent but unranked, or ``BREAK``.

        A few infrequent phrases may pass the bitmap; their true counts sort them out later.
        """
        found = np.full(len(hashes), BREAK, np.int64)
        if len(self.hashes):
            at = np.searchsorted(self.hashes, hashes)
            at[at == len(self.hashes)] = 0
            ranked = self.hashes[at] == hashes
            found[ranked] = self.ranks[at[ranked]]
        if self.bitmap is not None:
            bit = hashes >> np.uint64(64 - BITMAP_POWER)
            listed = (self.bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
            other = listed & (found == BREAK)
            found[other] = (hashes[other] >> np.uint64(2) | np.uint64(1 << 62)).view(np.int64)
        return found


def number_phrases(frequent: DataFrame) -> Numbers:
    """Number the rows of ``frequent`` (``hash``, ``n``) by falling ``n``, as far as ``RANKED`` reaches."""
    step = F.floor(16 * F.log2("n"))
    sizes = frequent.groupBy(step.alias("step")).count().collect()  # a few hundred steps at most
    total, lowest = 0, None
    for row in sorted(sizes, reverse=True):
        total += row["count"]
        if total > RANKED:
            break
        lowest = row["step"]
    ranked = F.lit(False) if lowest is None else step >= lowest
    top = frequent.filter(ranked).select("hash", "n").toArrow()
    hashes = top["hash"].to_numpy().view(np.uint64)
    ranks = np.empty(len(hashes), np.int64)
    ranks[np.lexsort((hashes, -top["n"].to_numpy()))] = np.arange(len(hashes))
    order = np.argsort(hashes)
    if total <= RANKED:
        return Numbers(hashes[order], ranks[order], None)
    bit = F.shiftrightunsigned("hash", 64 - BITMAP_POWER)
    word = F.shiftrightunsigned(bit, 6).alias("word")
    found = frequent.filter(~ranked).groupBy(word).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int"))).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_POWER - 6), np.uint64)
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return Numbers(hashes[order], ranks[order], bitmap)


def _language_blocks(batches: Batches) -> Iterator[tuple[pa.Array, WordBlock, np.ndarray]]:
    """Blocks of texts with their languages and a hash of each word within its language."""
    for batch in batches:
        for begin, end, texts in text_blocks(batch.column(1)):
            languages = batch.column(0).slice(begin, end - begin)
            block = WordBlock(texts, _IS_WORD)
            salts = np.array([xxh64_intdigest(x) for x in languages.to_pylist()], np.uint64)
            yield languages, block, mix(block.word_hashes(lower=True) ^ np.repeat(salts, block.counts))


_COUNTED = "lang string, hash long, word string, n long"


def _as_counts(languages: pa.Array, hashes: pa.Array, words: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([languages, hashes, words, pa.array(counts, pa.int64())], names=["lang", "hash", "word", "n"])


def _distinct_words(languages: pa.Array, hashes: np.ndarray, data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    found, first, counts = np.unique(hashes, return_index=True, return_counts=True)
    data = data.lower()  # bytes: only A-Z change
    words = [data[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    return _as_counts(languages.take(pa.array(first)), pa.array(found.view(np.int64)), pa.array(words, pa.binary()).view(pa.string()), counts)


def _count_words(batches: Batches) -> Batches:
    """Counts of words, and with neither hash nor word the number of all words of a language."""
    totals: Counter[str] = Counter()
    held, words, size = [], 0, 0

    def counted() -> pa.RecordBatch:
        languages, hashes, data, starts, ends = zip(*held)
        return _distinct_words(
            pa.concat_arrays(languages), np.concatenate(hashes), b"".join(data), np.concatenate(starts), np.concatenate(ends)
        )

    for languages, block, hashes in _language_blocks(batches):
        for language, count in zip(languages.to_pylist(), block.counts.tolist()):
            totals[language] += count
        of_words = languages.take(pa.array(np.repeat(np.arange(len(languages)), block.counts)))
        held.append((of_words, hashes, block.data.tobytes(), block.starts + size, block.ends + size))
        words, size = words + len(hashes), size + len(block.data)
        if words >= HELD:
            yield counted()
            held, words, size = [], 0, 0
    if held:
        yield counted()
    none = pa.nulls(len(totals))
    yield _as_counts(pa.array(list(totals), pa.string()), none.cast(pa.int64()), none.cast(pa.string()), list(totals.values()))


def _store_numbers(numbers: Numbers, longest: int) -> Callable[[Batches], Batches]:
    """The corpus as rows of word numbers, with ``BREAK`` between pieces."""

    def run(batches: Batches) -> Batches:
        for _, block, hashes in _language_blocks(batches):
            if not len(hashes):
                continue
            split = np.concatenate(([0], np.cumsum(_ENDS_PIECE[block.data], dtype=np.int64)))
            at = np.arange(len(hashes))
            at[1:] += np.cumsum(split[block.starts[1:]] > split[block.ends[:-1]])
            rows = 1 + at[-1] // ROW_PLACES
            places = np.full(rows * ROW_PLACES + longest - 1, BREAK, np.int64)
            places[at] = numbers.of(hashes)
            width = (ROW_PLACES + longest - 1) * places.itemsize
            data, step = places.tobytes(), ROW_PLACES * places.itemsize
            parts = [data[begin : begin + width] for begin in range(0, rows * step, step)]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], names=["places"])

    return run


def tile_counts(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct pairs and their counts, in several parts."""
    ranked = (left < RANKED) & (right < RANKED)
    a, b = left[ranked], right[ranked]
    across = -(-RANKED // TILE)
    tile = a // TILE * across + b // TILE
    address = a % TILE * TILE + b % TILE
    sizes = np.bincount(tile, minlength=across * across)
    order = np.argsort(tile.astype(np.uint16 if across <= 256 else np.int64), kind="stable")
    address, ends = address[order], np.cumsum(sizes)

    def pairs(tile: np.ndarray, address: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return tile // across * TILE + address // TILE, tile % across * TILE + address % TILE

    dense = sizes >= DENSE_PAIRS
    for t in np.flatnonzero(dense):
        cells = np.bincount(address[ends[t] - sizes[t] : ends[t]], minlength=TILE * TILE)
        used = np.flatnonzero(cells)
        yield *pairs(t, used), cells[used]
    tile = tile[order]
    sparse = ~dense[tile]
    keys, counts = np.unique(tile[sparse] * TILE * TILE + address[sparse], return_counts=True)
    yield *pairs(keys // (TILE * TILE), keys % (TILE * TILE)), counts

    a, b = left[~ranked], right[~ranked]
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    starts = np.flatnonzero(np.concatenate(([True] * (len(a) > 0), (a[1:] != a[:-1]) | (b[1:] != b[:-1]))))
    yield a[starts], b[starts], np.diff(np.append(starts, len(a)))


def _neighbours(places: np.ndarray, lengths: list[Numbers]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of overlapping phrases one word longer than ``lengths`` has entries, one per place where both are frequent."""
    for numbers in lengths:
        left, right = places[:, :-1], places[:, 1:]
        both = (left != BREAK) & (right != BREAK)
        places = np.full(left.shape, BREAK, np.int64)
        places[both] = numbers.of(pair_hash(left[both], right[both]))
    left, right = places[:, :ROW_PLACES], places[:, 1 : ROW_PLACES + 1]
    both = (left != BREAK) & (right != BREAK)
    return left[both], right[both]


def _count_pairs(lengths: list[Numbers]) -> Callable[[Batches], Batches]:
    def counted(held: list[tuple[np.ndarray, np.ndarray]]) -> Batches:
        left, right = (np.concatenate(side) for side in zip(*held))
        for columns in tile_counts(left, right):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["left", "right", "n"])

    def run(batches: Batches) -> Batches:
        held, size = [], 0
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.column(0).slice(begin, SLICE_ROWS).to_pylist()
                places = np.frombuffer(b"".join(rows), np.int64).reshape(len(rows), -1)
                held.append(_neighbours(places, lengths))
                size += len(held[-1][0])
                if size >= HELD:
                    yield from counted(held)
                    held, size = [], 0
        if held:
            yield from counted(held)

    return run


def _pair_hashes(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(pair_hash(left.to_numpy(), right.to_numpy()).view(np.int64))


def _code(numbers: Numbers) -> Column:
    """The number of the phrase whose hash is in column ``hash``."""
    return F.arrow_udf(lambda hashes: pa.array(numbers.of(hashes.to_numpy().view(np.uint64))), "long")("hash")


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT) -> tuple[DataFrame, list[DataFrame]]:
    """Word totals by ``lang``, and a table of the frequent phrases for each length from one word on.

    ``a`` is a phrase's count, ``firsts`` has the counts of its beginnings
    from one word on and ``rests`` those of its ends.  ``code`` is its number;
    of two words on, ``left`` and ``right`` are those of
    the phrase without its last and its first word.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)), "text")
    counted = texts.mapInArrow(_count_words, _COUNTED).groupBy("lang", "hash", "word").agg(F.sum("n").alias("n"))
    counted = materialize(counted.filter((F.col("n") >= least_count) | F.col("hash").isNull()), "collocation_words")
    totals, words = counted.filter("hash IS NULL").select("lang", "n"), counted.filter("hash IS NOT NULL")
    numbers = number_phrases(words)
    corpus = materialize(texts.mapInArrow(_store_numbers(numbers, longest), "places binary"), "collocation_corpus")
    none = F.array().cast("array<long>")
    phrases = words.select(
        _code(numbers).alias("code"), "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), F.col("n").alias("a"),
        none.alias("firsts"), none.alias("rests"),
    )
    found, lengths = [materialize(phrases, "collocation_phrases")], []
    for _ in range(longest - 1):
        pairs = corpus.mapInArrow(_count_pairs(lengths), "left long, right long, n long")
        pairs = pairs.groupBy("left", "right").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)
        pairs = materialize(pairs.withColumn("hash", F.arrow_udf(_pair_hashes, "long")("left", "right")), "collocation_pairs")
        numbers = number_phrases(pairs)
        lengths = [*lengths, numbers]
        phrases = (
            pairs.withColumn("code", _code(numbers))
            .join(found[-1].select(F.struct("*").alias("l")), F.col("left") == F.col("l.code"))
            .join(found[-1].select(F.struct("code", "last", "a", "rests").alias("r")), F.col("right") == F.col("r.code"))
            .select(
                "code", "left", "right", "l.lang", F.concat_ws(" ", "l.phrase", "r.last").alias("phrase"), "r.last", F.col("n").alias("a"),
                F.array_append("l.firsts", F.col("l.a")).alias("firsts"), F.array_append("r.rests", F.col("r.a")).alias("rests"),
            )
        )
        found.append(materialize(phrases, "collocation_phrases"))
    return totals, found


def _not_covered(phrases: DataFrame, longer: DataFrame, percent: int) -> DataFrame:
    """``phrases`` without those of which a phrase in ``longer`` has ``percent`` of the occurrences.

    Phrases one word longer are enough: whatever contains the phrase contains one of them, which is at least as frequent.
    """
    sides = longer.select(F.col("left").alias("code"), "a").unionByName(longer.select(F.col("right").alias("code"), "a"))
    most = sides.groupBy("code").agg(F.max("a").alias("most"))
    return phrases.join(most, "code", "left").filter(F.col("most").isNull() | (100 * F.col("most") < percent * F.col("a")))


def weakest_cut(a: Column, n: Column, firsts: Column, rests: Column) -> Column:
    """``score``, ``cut``, ``l`` and ``r`` of the cut with the lowest ``floor(1000 * a * n / (l * r))``, the first of equal ones.

    ``firsts`` has the counts of the parts before each cut, and ``rests``
    those after it from the last cut on.  Products are exact up to 38 digits.
    """
    whole = "decimal(38,0)"
    product = F.lit(1000).cast("decimal(4,0)") * a.cast("decimal(17,0)") * n.cast("decimal(17,0)")
    cuts = F.zip_with(firsts, F.reverse(rests), lambda l, r: F.struct(l.alias("l"), r.alias("r")))

    def scored(cut: Column, place: Column) -> Column:
        apart = (cut["l"].cast("decimal(19,0)") * cut["r"].cast("decimal(19,0)")).cast(whole)
        score = F.call_function("div", product.cast(whole), apart)
        return F.struct(score.alias("score"), (place + 1).alias("cut"), cut["l"].alias("l"), cut["r"].alias("r"))

    return F.array_min(F.transform(cuts, scored))


def collocations(
    docs: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT, covered_percent: int = COVERED_PERCENT, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of each language by ``score``, from the ``text`` and ``lang`` of ``docs``.

    Columns: ``lang``, ``rank`` from 1, ``phrase``, its count ``a``, the
    counts ``l`` and ``r`` of the two parts at its weakest cut, the number
    ``n`` of all words and ``score``, how many thousandths of the count
    expected by chance the phrase has.  Ties go to the larger ``a``, then to
    the smaller phrase in byte order.

    Phrases have 2 to ``longest`` words, at least ``least_count`` occurrences
    and don't reach over punctuation or line ends.  The case of A-Z is
    ignored.  A phrase is left out where a longer one has ``covered_percent``
    of its occurrences.  A NULL text counts as empty, a NULL language as
    ``und``.  Repeated rows count as often as they occur; other columns are
    ignored.
    """
    totals, found = frequent_phrases(docs, longest, least_count)
    columns = ["lang", "phrase", "a", "firsts", "rests"]
    kept = found[-1].select(columns)
    for phrases, longer in zip(found[1:-1], found[2:]):
        kept = kept.unionByName(_not_covered(phrases, longer, covered_percent).select(columns))
    cut = weakest_cut(F.col("a"), F.col("n"), F.col("firsts"), F.col("rests"))
    scored = kept.join(totals, "lang").select("lang", "phrase", "a", "n", F.inline(F.array(cut)))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each part first, so that no task sorts a whole language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("part")
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).filter(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The best 2,000 collocations of each language in the documents of ``folder``."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
