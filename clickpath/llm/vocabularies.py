"""Public tokeniser vocabularies, read on the driver and sent to tasks with the code that uses them.

A vocabulary file is under two megabytes.  ``TOKENIZER_DIR`` names the
folder unless a caller gives another.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from typing import Any

import sentencepiece


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(1)
def loaded(make: Callable[[bytes], Any], file: bytes) -> Any:
    """What ``make`` builds from a vocabulary file, kept for the worker's next tasks.

    A worker keeps the last one only: stages that use different vocabularies
    run in the same workers, and their memory would add up.
    """
    return make(file)


def piece_processor(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, int]:
    """The tokeniser of a SentencePiece model, and the id of its first byte token."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    return pieces, pieces.piece_to_id("<0x00>")
