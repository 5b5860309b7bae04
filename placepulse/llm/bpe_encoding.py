"""Byte-pair encoding of whole texts with reuse of content-defined chunks.

A rolling hash of the last bytes cuts texts into chunks, so that a passage shared by
two documents falls into the same chunks wherever it stands.  A chunk is encoded once
in a task and remembered.  What reaches over a cut is then encoded again together:
the piece between the last white space before the cut and the first one after it.
White space always ends a token, so the joined tokens equal those of the whole text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from placepulse.llm import documents, tokenizers
from placepulse.llm.bytearrays import Texts, slices

CHUNK_BITS = 9
CHUNK_MEMORY = 16 << 20
NOTHING = (0, "", "")
_SPACES = b" \t\n\r\x0b\x0c"


def cuts(data: np.ndarray, bits: int = CHUNK_BITS) -> np.ndarray:
    """Places after which a rolling hash of the last 16 bytes ends a chunk, every 2**bits on average."""
    h = (data.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1)
    for k in (1, 2, 4, 8):
        h[k:] = h[k:] + (h[:-k] << np.uint32(k))
        h = h ^ (h >> np.uint32(15)) if k == 2 else h
    h *= np.uint32(0x85EBCA6B)
    return np.flatnonzero(h >> np.uint32(32 - bits) == 0) + 1


def chunked(texts: Texts, bits: int = CHUNK_BITS) -> list[list[bytes]]:
    """The chunks of each text, in order; an empty text has none."""
    places, data = cuts(texts.data, bits), texts.data.tobytes()
    inside = np.searchsorted(places, texts.bounds, side="right").tolist()
    bounds, places = texts.bounds.tolist(), places.tolist()
    return [[data[p:q] for p, q in pairwise([a, *places[i:j], b]) if q > p]
            for (a, b), (i, j) in zip(pairwise(bounds), pairwise(inside), strict=True)]


class Encoder:
    """Encodes documents as one tokenizer would, as text: ids and tokens joined by spaces.

    Only words of chunks not met before, and what reaches over a cut, are looked up or encoded.
    """

    def __init__(self, definition: str):
        self.encoder = tokenizers.PieceEncoder(definition)
        tokenizer = self.encoder.tokenizer
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        self.ids = [f" {i}" for i in range(size)]
        self.tokens = [f" {tokenizer.id_to_token(i)}" for i in range(size)]
        self.words = tokenizers.Memo(self._encode)
        self.chunks: dict[bytes, tuple] = {}
        self.held = 0

    def _encode(self, pieces: list[bytes]) -> Iterator[tuple[int, str, str]]:
        """Count, ids and tokens of each piece; every id and token is led by a space."""
        for found in self.encoder([p.decode() for p in pieces]):
            found = found.tolist()
            yield len(found), "".join([self.ids[i] for i in found]), "".join([self.tokens[i] for i in found])

    def _learn(self, chunks: Iterable[bytes]) -> None:
        """Encode the chunks not met before: what lies between their first and last white space."""
        if self.held > CHUNK_MEMORY:
            self.chunks.clear()
            self.held = 0
        new = [(chunk, *_divided(chunk)) for chunk in set(chunks).difference(self.chunks)]
        known = self.words.learn(chain.from_iterable(inner for _, _, _, inner, _ in new))
        for chunk, head, closed, inner, tail in new:
            self.chunks[chunk] = head, closed, _joined([known[w] for w in inner]), tail
            self.held += len(chunk) * 8

    def _laid(self, chunks: list[bytes]) -> tuple[list[bytes], list[tuple]]:
        """The pieces that reach over cuts, and the encoded insides of chunks that follow each of them."""
        joins, insides, open_ = [], [], []
        for chunk in chunks:
            head, closed, inside, tail = self.chunks[chunk]
            open_.append(head)
            if closed:
                joins.append(b"".join(open_))
                insides.append(inside)
                open_ = [tail]
        return [*joins, b"".join(open_)], [*insides, NOTHING]

    def encode(self, texts: list[list[bytes]]) -> Iterator[tuple[int, str, str]]:
        """Count, ids and tokens of each text, given as its chunks."""
        self._learn(chain.from_iterable(texts))
        laid = [self._laid(chunks) for chunks in texts]
        known = self.words.learn(join for joins, _ in laid for join in joins if join)
        for joins, insides in laid:
            pairs = zip(joins, insides, strict=True)
            n, ids, tokens = _joined([part for join, inside in pairs for part in (known[join] if join else NOTHING, inside)])
            yield n, ids[1:], tokens[1:]


def _divided(chunk: bytes) -> tuple[bytes, bool, list[bytes], bytes]:
    """What precedes the first white space, whether there is any, the words between, and what follows the last."""
    words = chunk.split()
    head = words.pop(0) if words and chunk[0] not in _SPACES else b""
    tail = words.pop() if words and chunk[-1] not in _SPACES else b""
    return head, len(head) < len(chunk), words, tail


def _joined(parts: list[tuple[int, str, str]]) -> tuple[int, str, str]:
    if not parts:
        return NOTHING
    n, ids, tokens = zip(*parts, strict=True)
    return sum(n), "".join(ids), "".join(tokens)


def encode(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text",
           details: bool = True) -> DataFrame:
    """One row per document: the key, ``n_tokens``, and digests of ids and decoded text.

    With ``details`` also ``ids`` and ``decoded``.  ``definition`` is the content of a
    tokenizer file whose tokens end at white space and that decodes by joining tokens
    with spaces.  Null and empty texts have no tokens.  Repeated rows give repeated rows, an
    empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizers.once(Encoder, shared.value)
        for batch, texts in slices(batches):
            rows = [(n, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest(),
                     *((ids, decoded) if details else ()))
                    for n, ids, decoded in encoder.encode(chunked(texts))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *[pa.array(c) for c in zip(*rows, strict=True)]], fields)

    fields = ["key", "n_tokens", "ids_sha256", "decoded_sha256", *(["ids", "decoded"] if details else [])]
    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_tokens long, " + ", ".join(f"{f} string" for f in fields[2:])
    return docs.selectExpr(f"`{key}` as key", f"`{text}` as text").mapInArrow(work, schema).withColumnRenamed("key", key)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    path = f"{tokenizers.folder()}/word_bpe_49k.json"
    return encode(documents.read(spark, root), tokenizers.definition(path), details=False)
