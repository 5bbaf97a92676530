"""Byte-level BPE as a finite-state transducer.

Merging byte pairs looks at a whole piece of text again and again.  Read
left to right, the same result needs little memory: every prefix of a piece
has exactly one last token, the one that ends there and that merging leaves
apart from the token before it.  A prefix end stays open as long as some
token may still begin there and reach past the bytes read.  Once all open
ends share their first tokens, these are final and are emitted.

The open ends are the state of a transducer.  States and their steps are
built when a text first needs them and are kept for the next texts, up to
``MOST_STEPS``.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import marshal
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.vocabularies import loaded, read_vocabulary

#: Splits a text into the pieces that are encoded one by one.
PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Steps and pieces a worker remembers before it starts afresh.
MOST_STEPS = 400_000
MOST_PIECES = 300_000
#: Longer pieces are not remembered.
LONGEST_PIECE = 40
_BYTES = [bytes((b,)) for b in range(256)]
#: Tokens decoded at once.
DECODED_TOKENS = 65_536


class Transducer:
    """Encodes text by the ranks of a vocabulary, which holds every single byte."""

    def __init__(self, ranks: dict[bytes, int], most_steps: int = MOST_STEPS, most_pieces: int = MOST_PIECES):
        self.ranks, self.most_steps, self.most_pieces = ranks, most_steps, most_pieces
        self.openings = {token[:k] for token in ranks for k in range(1, len(token))}
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.halves: dict[bytes, tuple[bytes, bytes]] = {}
        self.pieces: dict[str, bytes] = {}
        self._forget()

    def _forget(self) -> None:
        self.states: dict[bytes, dict] = {}
        self.steps = 0
        self.start = self._state(((b"", b"", b""),))

    def _state(self, ends: tuple[tuple[bytes, bytes, bytes], ...]) -> dict:
        """The state with these open ends; maps a byte to (next state, packed ids emitted).

        An open end is the bytes read since, the token that ends there, and
        the packed ids up to there that are not emitted yet.  A state keeps
        them as one string of bytes, a fraction of the size of the tuples.
        """
        key = marshal.dumps(ends, 2)
        state = self.states.get(key)
        if state is None:
            state = self.states[key] = {"ends": key}
        return state

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge made ``token``."""
        found = self.halves.get(token)
        if found is None:
            parts, never = [token[i : i + 1] for i in range(len(token))], len(self.ranks) * 2
            while len(parts) > 2:
                joined = [self.ranks.get(a + b, never) for a, b in zip(parts, parts[1:])]
                i = joined.index(min(joined))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            found = self.halves[token] = parts[0], parts[1]
        return found

    def _stay_apart(self, last: bytes, token: bytes) -> bool:
        """Whether merging the bytes of both tokens ends in just these two.

        Takes back the merges next to the border, the latest first.  The two
        parts that then meet would have merged if their merge comes before
        the one taken back; of equal merges the left one comes first.
        """
        ranks, left, right, before = self.ranks, last, token, len(self.ranks) * 2
        while left:
            if ranks.get(left + right, before) < before:
                return False
            left_rank = ranks[left] if len(left) > 1 else -1
            right_rank = ranks[right] if len(right) > 1 else -1
            if left_rank > right_rank:
                before, left = left_rank, self._halves(left)[1]
            elif right_rank >= 0:
                before, right = right_rank + 1, self._halves(right)[0]
            else:
                break
        return True

    def _step(self, state: dict, byte: int) -> tuple[dict, bytes]:
        ends, closed = [], None
        for since, last, ids in marshal.loads(state["ends"]):
            since += _BYTES[byte]
            if closed is None and since in self.packed and self._stay_apart(last, since):
                closed = b"", since, ids + self.packed[since]
            if since in self.openings:
                ends.append((since, last, ids))
        ends.append(closed)
        final = 0
        if len(ends) == 1:
            final = len(closed[2])
        else:
            low, high = min(e[2] for e in ends), max(e[2] for e in ends)
            while final < len(low) and low[final : final + 4] == high[final : final + 4]:
                final += 4
        emitted = closed[2][:final]
        if final:
            ends = [(since, last, ids[final:]) for since, last, ids in ends]
        step = state[byte] = self._state(tuple(ends)), emitted
        self.steps += 1
        return step

    def _run(self, piece: str) -> bytes:
        data = piece.encode()
        if data in self.ranks:
            return self.packed[data]
        if self.steps > self.most_steps:
            self._forget()
        state, out = self.start, []
        for byte in data:
            state, ids = state.get(byte) or self._step(state, byte)
            if ids:
                out.append(ids)
        out.append(marshal.loads(state["ends"])[-1][2])
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        known, out = self.pieces, []
        for piece in PIECE.findall(text):
            ids = known.get(piece)
            if ids is None:
                ids = self._run(piece)
                if len(piece) <= LONGEST_PIECE:
                    if len(known) >= self.most_pieces:
                        known.clear()
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)


def stream_text(ids: Iterable[int], tokens: list[bytes]) -> Iterator[str]:
    """Text of a stream of token ids, given out as soon as its characters are whole.

    A token may end inside a character.  An incremental UTF-8 decoder keeps
    the open bytes as its state until the rest arrives; bytes that can't
    belong to a character become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for i in ids:
        text = decoder.decode(tokens[i])
        if text:
            yield text
    text = decoder.decode(b"", final=True)
    if text:
        yield text


def _decode(packed: np.ndarray, tokens: list[bytes]) -> str:
    """The text of token ids, decoded in stretches of ``DECODED_TOKENS``."""
    decoder, parts = codecs.getincrementaldecoder("utf-8")("replace"), []
    for begin in range(0, len(packed), DECODED_TOKENS):
        stretch = packed[begin : begin + DECODED_TOKENS].tolist()
        parts.append(decoder.decode(b"".join(map(tokens.__getitem__, stretch))))
    return "".join([*parts, decoder.decode(b"", final=True)])


def parse_ranks(file: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its id on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines()) if token}


def _codec(file: bytes) -> tuple[Transducer, list[bytes]]:
    """The encoder of a rank file, and the bytes of each token id."""
    ranks = parse_ranks(file)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return Transducer(ranks), tokens


def encode(text: Column, ranks: bytes) -> Column:
    """Token ids of each text as an array; NULL counts as empty.  ``ranks`` is the content of a rank file."""

    def run(texts: pa.Array) -> pa.Array:
        transducer, _ = loaded(_codec, ranks)
        packed, offsets = bytearray(), np.zeros(len(texts) + 1, np.int32)
        for i, text in enumerate(texts, 1):
            packed += transducer.encode(text.as_py() or "")
            offsets[i] = len(packed) // 4
        ids = pa.Array.from_buffers(pa.int32(), len(packed) // 4, [None, pa.py_buffer(packed)])
        return pa.ListArray.from_arrays(pa.array(offsets), ids)

    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """Text of each array of token ids; NULL stays NULL."""

    def run(arrays: pa.Array) -> pa.Array:
        _, tokens = loaded(_codec, ranks)
        return pa.array([None if x.values is None else _decode(x.values.to_numpy(False), tokens) for x in arrays], pa.string())

    return F.arrow_udf(run, "string")(ids)


def encode_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the token ids of each document's text."""
    ranks = read_vocabulary("byte_bpe_multi_50k.tiktoken", tokenizers)
    ids = encode(F.col("text"), ranks)
    return docs.select("doc_id", "lang", "source", ids.alias("token_ids")).withColumn("n_tokens", F.size("token_ids"))


def encoding_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count, a digest of the ids and a digest of the text decoded from them, for every document in ``folder``.

    Ids stay in the task that made them: a corpus has more bytes of ids than of text.
    """
    ranks = read_vocabulary("byte_bpe_multi_50k.tiktoken", tokenizers)

    def run(texts: pa.Array) -> pa.Array:
        (transducer, tokens), rows = loaded(_codec, ranks), []
        for text in texts:
            packed = transducer.encode(text.as_py() or "")
            decoded = _decode(np.frombuffer(packed, "<u4"), tokens).encode()
            rows.append((len(packed) // 4, hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        kinds = [pa.int64(), pa.string(), pa.string()]
        columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])

    digests = F.arrow_udf(run, "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")
