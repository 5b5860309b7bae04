import hashlib

import pyarrow as pa
import pytest
from corpus import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F

from placepulse.llm import bpe_encoding, token_counts, tokenizers
from placepulse.llm.bytearrays import slices


@pytest.fixture(scope="module")
def word_tokenizer():
    return tokenizers.definition(f"{tokenizers.folder()}/word_bpe_49k.json")


@pytest.fixture(scope="module")
def byte_tokenizer():
    return tokenizers.definition(f"{tokenizers.folder()}/byte_bpe_50k.json")


def as_chunks(texts, bits=bpe_encoding.CHUNK_BITS, limit=1 << 20):
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    return [bpe_encoding.chunked(part, bits) for _, part in slices([batch], limit=limit)]


@pytest.mark.parametrize("bits", [1, 4, 9])
def test_chunked_encoding_equals_the_whole_text(word_tokenizer, bits):
    texts = [*ODD_TEXTS, "".join(t or "" for t in ODD_TEXTS), prose(1), prose(1) + " end"]
    encoder, whole = bpe_encoding.Encoder(word_tokenizer), tokenizers.load(word_tokenizer)
    found = [row for part in as_chunks(texts, bits, limit=500) for row in encoder.encode(part)]
    for text, (n, ids, decoded) in zip(texts, found, strict=True):
        expected = whole.encode(text or "", add_special_tokens=False).ids
        assert (n, ids) == (len(expected), " ".join(map(str, expected))), text[:60]
        assert decoded == whole.decode(expected, skip_special_tokens=False)


def test_shared_passages_are_encoded_once(word_tokenizer):
    passage = " ".join(f"word{i}" for i in range(5000))
    encoder, asked = bpe_encoding.Encoder(word_tokenizer), []
    learn = encoder.words.learn
    encoder.words.learn = lambda words: learn(asked.extend(words := list(words)) or words)
    list(encoder.encode(as_chunks(["One opening. " + passage])[0]))
    assert len(asked) >= 5000
    asked.clear()
    list(encoder.encode(as_chunks(["Another, longer opening. " + passage + " and an end"])[0]))
    assert len(asked) < 500  # the first and last chunk, and a word at each cut


def test_encoding_digests(spark, word_tokenizer):
    docs = documents(spark, ODD_TEXTS).withColumn("n_tokens", F.lit(-1))
    whole = tokenizers.load(word_tokenizer)
    rows = bpe_encoding.encode(docs, word_tokenizer).collect()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        ids = whole.encode(ODD_TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(whole.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert bpe_encoding.encode(docs.limit(0), word_tokenizer).count() == 0


def test_counts_equal_the_library_and_come_from_the_cache(spark, byte_tokenizer, workdir):
    whole, cache = tokenizers.load(byte_tokenizer), f"{workdir}/cache"
    docs = documents(spark, [*ODD_TEXTS, *ODD_TEXTS])
    rows = token_counts.count_tokens(docs, byte_tokenizer, cache).collect()
    assert len(rows) == 2 * len(ODD_TEXTS)
    for r in rows:
        text = ODD_TEXTS[r.doc_id % len(ODD_TEXTS)] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(whole.encode(text, add_special_tokens=False).ids)), text
    stored = spark.read.parquet(cache).count()
    assert stored == len({t or "" for t in ODD_TEXTS})  # one count for each distinct text
    more = documents(spark, [*ODD_TEXTS, "a new text"])
    assert token_counts.count_tokens(more, byte_tokenizer, cache).count() == len(ODD_TEXTS) + 1
    assert spark.read.parquet(cache).count() == stored + 1
    assert token_counts.count_tokens(more.limit(0), byte_tokenizer, cache).count() == 0


def test_memory_of_pieces_stays_bounded():
    memo = tokenizers.Memo(lambda new: [p * 2 for p in new], size=10)
    for i in range(100):
        known = memo.learn([i, i + 1])
        assert known[i] == 2 * i and known[i + 1] == 2 * i + 2
        assert len(known) <= 12
