"""Tokenizer files for use inside tasks, with a bounded memory of pieces already encoded."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np

MEMORY = 400_000
_loaded: dict[tuple, object] = {}


def folder() -> str:
    """The folder of tokenizer files that TOKENIZER_DIR names."""
    return os.environ["TOKENIZER_DIR"]


def definition(path: str) -> str:
    """Content of a tokenizer's JSON file, to be broadcast to the executors."""
    return Path(path).read_text(encoding="utf-8")


def once(make: Callable, *arguments):
    """What ``make`` gives for ``arguments``; later tasks of the same process share it."""
    if (key := (make, *arguments)) not in _loaded:
        _loaded[key] = make(*arguments)
    return _loaded[key]


def load(text: str):
    """The tokenizer that ``text`` defines, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceEncoder:
    """Encodes many short pieces at a time.

    The pieces are laid end to end with a special token between them, which always
    ends a piece, and the ids are divided where it stands.
    """

    def __init__(self, text: str):
        self.tokenizer = load(text)
        self.mark_id, mark = min(self.tokenizer.get_added_tokens_decoder().items())
        self.mark = mark.content

    def __call__(self, pieces: list[str]) -> list[np.ndarray]:
        """The ids of each piece."""
        plain = [p for p in pieces if "<" not in p]
        ids = np.array(self.tokenizer.encode_batch_fast([self.mark.join(plain)], add_special_tokens=False)[0].ids, np.int64)
        parts = iter(self._divide(ids, len(plain)))
        return [next(parts) if "<" not in p else
                np.array(self.tokenizer.encode(p, add_special_tokens=False).ids, np.int64) for p in pieces]

    def _divide(self, ids: np.ndarray, n: int) -> list[np.ndarray]:
        ends = [*np.flatnonzero(ids == self.mark_id).tolist(), len(ids)][:n]
        return [ids[a + 1:b] for a, b in zip([-1, *ends], ends, strict=False)]


class Memo:
    """Remembers what ``encode`` gave for a piece, for up to ``size`` pieces at a time.

    When the memory is full the older half is forgotten, and encoded again if it is met.
    """

    def __init__(self, encode: Callable[[list], Iterable], size: int = MEMORY):
        self.encode, self.size = encode, size
        self.known: dict = {}

    def learn(self, pieces: Iterable) -> dict:
        """Encode the distinct ``pieces`` not known yet; returns the memory, which holds them all."""
        pieces = set(pieces)
        if len(self.known) + len(pieces.difference(self.known)) > self.size:
            for piece in list(self.known)[:len(self.known) // 2]:
                del self.known[piece]
        new = list(pieces.difference(self.known))
        self.known.update(zip(new, self.encode(new), strict=True))
        return self.known
