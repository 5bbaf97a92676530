"""Words of many texts at once, as NumPy arrays over one flat byte buffer.

Operators that look at every word of a corpus work on blocks of a few
megabytes.  A block joins its texts, each closed by a line feed, so a word
never spans two texts.  Words are runs of bytes other than the space and the
control characters 0x09-0x0D; in UTF-8 these bytes never occur inside
another character.  Hashes are polynomial over the bytes, taken for all
words with one prefix sum, and mixed to 64 well-spread bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 512

IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
_LOWER_BYTE = _BYTE.copy()
_LOWER_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def _power_table(kind: str, size: int) -> np.ndarray:
    table = _powers[kind]
    if len(table) < size:
        base = _BASE if kind == "base" else pow(_BASE, -1, 2**64)
        steps = np.full(size + size // 4, base, np.uint64)
        steps[0] = 1
        table = _powers[kind] = np.multiply.accumulate(steps)
    return table[:size]


def power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for hashes of stretches by prefix sums."""
    return _power_table("base", size), _power_table("inverse", size)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; NULL counts as empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


class WordBlock:
    """The words of a list of texts.

    ``starts``/``ends`` are byte positions in ``data``; words
    ``first[i]:first[i + 1]`` belong to text ``i``, which begins at byte
    ``text_start[i]``.  ``is_word`` tells for each byte whether it belongs to
    a word; the line feed never does.
    """

    def __init__(self, texts: list[bytes], is_word: np.ndarray = IS_WORD):
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        self.text_start = np.concatenate(([0], np.cumsum(lengths)))
        in_word = is_word[self.data]
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        if len(in_word) and in_word[0]:
            edges = np.concatenate(([0], edges))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.text_start)
        self.counts = np.diff(self.first)
        self._sums: dict[bool, np.ndarray] = {}

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each byte span; ``lower`` ignores the case of A-Z."""
        sums = self._sums.get(lower)
        if sums is None:
            table = _LOWER_BYTE if lower else _BYTE
            sums = self._sums[lower] = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(table[self.data] * _power_table("base", len(self.data)), out=sums[1:])
        return mix((sums[ends] - sums[starts]) * _power_table("inverse", len(self.data) + 1)[starts])

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends, lower)

    def total(self, flags: np.ndarray) -> np.ndarray:
        """Per text, the sum of one value per byte of ``data``."""
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return np.diff(sums[self.text_start])


def blocks(texts: list[bytes], size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes; a longer text is a range of its own."""
    begin, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield begin, i
            begin, held = i, 0
        held += len(text) + 1
    if begin < len(texts):
        yield begin, len(texts)


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, int, list[bytes]]]:
    """Ranges of rows and their texts' bytes, a block at a time, so a large batch is never held as a list."""
    for row in range(0, len(texts), BLOCK_ROWS):
        part = as_bytes(texts.slice(row, BLOCK_ROWS))
        for begin, end in blocks(part):
            yield row + begin, row + end, part[begin:end]


_PLACE = np.random.default_rng(11).integers(1, 2**63, 64, np.uint64) | np.uint64(1)


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``size`` consecutive words, the case of A-Z ignored.

    A text of fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    found: list[np.ndarray] = []
    for begin, end in blocks(texts):
        block = WordBlock(texts[begin:end])
        words = block.word_hashes(lower=True)
        rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size if len(rolled) else 0):
            rolled += words[k : k + len(rolled)] * _PLACE[k]
        rolled = mix(rolled)
        for a, b in zip(block.first[:-1].tolist(), block.first[1:].tolist()):
            if b - a >= size:
                found.append(np.unique(rolled[a : b - size + 1]))
            elif b > a:
                found.append(mix((words[a:b] * _PLACE[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
            else:
                found.append(rolled[:0])
    return found
