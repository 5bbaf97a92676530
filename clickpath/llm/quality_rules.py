"""Quality rules on repetition and tokeniser fertility.

A public vocabulary that was built from ordinary text splits ordinary text
into few, varied pieces.  Markup debris, symbol noise and word salad break
into short and monotonous ones.  Three measures show it: characters per
token, the share of tokens that are single bytes the vocabulary had to fall
back on, and the entropy of the tokens.  Each known language has its own
band; a text in another or no stated language has that of its main script.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.vocabularies import loaded, piece_processor, read_vocabulary
from clickpath.llm.word_arrays import IS_WORD, WordBlock, mix, text_blocks

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Token entropy is measured against that of this many distinct tokens, or of the text's length if it is shorter.
ENTROPY_TOKENS = 512


class Band(NamedTuple):
    """What a language's ordinary texts keep to; a text outside is rejected."""

    least_chars_per_token: float
    most_fallback_share: float
    least_entropy: float


#: By language; set so that under one in a hundred ordinary texts falls outside.
BANDS = {
    "de": Band(2.40, 0.06, 0.70),
    "en": Band(2.35, 0.06, 0.71),
    "es": Band(2.10, 0.06, 0.69),
    "fr": Band(2.00, 0.06, 0.69),
}


class Script(NamedTuple):
    """First bytes of a script's letters in UTF-8, and the band of its texts."""

    first_bytes: bytes
    band: Band


#: For texts in other languages; set on program manuals and messages in some ninety languages, so that about one in a
#: hundred falls outside.  Vietnamese and Turkish have the fewest characters per token in Latin letters.
SCRIPTS = {
    "latin": Script(bytes([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)]), Band(1.40, 0.15, 0.69)),
    "cyrillic": Script(bytes(range(0xD0, 0xD4)), Band(1.45, 0.06, 0.67)),
    "greek": Script(b"\xCD\xCE\xCF", Band(0.95, 0.06, 0.48)),
    "arabic": Script(bytes(range(0xD8, 0xDC)), Band(0.90, 0.25, 0.485)),
    "cjk": Script(bytes(range(0xE3, 0xEE)), Band(0.85, 0.33, 0.62)),
    # Scripts that the vocabulary knows little of, such as those of India.
    "other": Script(bytes([0xD4, 0xD5, 0xD6, 0xD7, *range(0xDC, 0xE2)]), Band(0.30, 0.96, 0.35)),
}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def main_script(text: bytes) -> str:
    """The script of most letters in a UTF-8 text; Latin if it has no letters."""
    return min(SCRIPTS, key=lambda name: len(text.translate(None, SCRIPTS[name].first_bytes)))


def band_of(lang: str | None, text: bytes) -> Band:
    """The band of ``lang``, written in any case and with or without a region (``en-US``), or else of the main script."""
    language = (lang or "").strip().lower().replace("_", "-").split("-")[0]
    return BANDS.get(language) or SCRIPTS[main_script(text)].band


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of entries equal to an earlier one, and of the entries just before them in equality order."""
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    return order[same + 1], order[same]


def _text_measures(block: WordBlock) -> dict[str, np.ndarray]:
    texts = len(block.counts)
    characters = (block.data & 0xC0) != 0x80

    line_ends = np.flatnonzero(block.data == 10)
    line_starts = np.concatenate(([0], line_ends[:-1] + 1))
    has_word = np.searchsorted(block.starts, line_starts) < np.searchsorted(block.starts, line_ends)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_text = np.searchsorted(block.text_start, line_starts, side="right") - 1
    lines = mix(block.span_hashes(line_starts, line_ends) + line_text.astype(np.uint64) * _STEP)
    later, _ = _repeats(lines)

    words, word_text = block.word_hashes(), np.repeat(np.arange(texts), block.counts)
    windows = np.flatnonzero(word_text[2:] == word_text[:-2])
    keys = words[windows] + mix(words[windows + 1] + _STEP) * np.uint64(3) + mix(words[windows + 2] ^ _STEP) * np.uint64(5)
    again = np.concatenate(_repeats(mix(keys + word_text[windows].astype(np.uint64) * _STEP)))
    repeated = np.zeros(len(words), bool)
    for place in range(3):
        repeated[windows[again] + place] = True

    return {
        "n_words": block.counts,
        "word_chars": block.total(characters & IS_WORD[block.data]),
        "n_symbols": block.total(_SYMBOL[block.data]),
        "n_dup_lines": np.bincount(line_text[later], minlength=texts),
        "n_repeat_words": np.bincount(word_text[repeated], minlength=texts),
    }


def _fertility(texts: list[bytes], vocabulary: bytes) -> np.ndarray:
    """Characters per token, share of byte tokens and relative token entropy; zeros for a text without tokens.

    Lines are split into tokens one by one, so memory follows the longest line.
    """
    pieces, first_byte = loaded(piece_processor, vocabulary)
    out = np.zeros((len(texts), 3))
    for i, text in enumerate(texts):
        line_ids = pieces.encode(text.decode().split("\n"), num_threads=1)
        ids = np.fromiter((x for line in line_ids for x in line), np.int64)
        if len(ids):
            shares = np.bincount(ids)
            shares = shares[shares > 0] / len(ids)
            most = np.log2(max(2, min(len(ids), ENTROPY_TOKENS)))
            from_bytes = ((ids >= first_byte) & (ids < first_byte + 256)).mean()
            out[i] = len(text.decode()) / len(ids), from_bytes, -(shares * np.log2(shares)).sum() / most
    return out


_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_RESULT = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, "
    "base_failed: boolean, kept: boolean, chars_per_token: double, fallback_share: double, token_entropy: double>"
)


def quality(text: Column, lang: Column, vocabulary: bytes) -> Column:
    """Measures and verdict of each text, as a struct.

    A NULL text counts as empty and fails, as any text of under
    ``LEAST_WORDS`` words does.  ``vocabulary`` holds a SentencePiece model
    with byte fallback.  A text whose ``lang`` is NULL or has no band of its
    own is held to the band of its main script.
    """

    def run(texts: pa.Array, langs: pa.Array) -> pa.Array:
        names, parts = langs.to_pylist(), []
        for begin, end, block in text_blocks(texts):
            found = _text_measures(WordBlock(block))
            words = found["n_words"]
            failed = (words < LEAST_WORDS) | (100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * words)
            fertility = _fertility(block, vocabulary)
            band = np.array([band_of(name, one) for name, one in zip(names[begin:end], block)])
            inside = (fertility[:, 0] >= band[:, 0]) & (fertility[:, 1] <= band[:, 1]) & (fertility[:, 2] >= band[:, 2])
            columns = [*(found[m].astype(np.int64) for m in _MEASURES), failed, ~failed & inside, *fertility.T]
            names_out = [*_MEASURES, "base_failed", "kept", "chars_per_token", "fallback_share", "token_entropy"]
            parts.append(pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names_out))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(m, pa.int64()) for m in _MEASURES]))

    return F.arrow_udf(run, _RESULT)(text, lang)


def quality_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Measures and verdict of every document in ``folder``."""
    vocabulary = read_vocabulary("piece_bpe_32k.model", tokenizers)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", quality(F.col("text"), F.col("lang"), vocabulary).alias("q")).select("doc_id", "q.*")


def drop_low_quality(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``docs`` without the rows that the rules reject."""
    vocabulary = read_vocabulary("piece_bpe_32k.model", tokenizers)
    return docs.filter(quality(F.col("text"), F.col("lang"), vocabulary)["kept"])
