"""Byte-level BPE against the tiktoken library, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from skytiles.llm.byte_bpe import PATTERN, ByteBpe, PerfectHash, decode_tokens, encode_texts, encoded_documents
from skytiles.llm.tokens import tokenizer_file

ODD = ["", None, " ", "  ", "a", " a  b\n\n c \t\td  ", "it's I'LL don't 12345 x²³ ½", "日本語 テキスト", "a\x00b\x1c c\x1d\x1e \x1f d\x85e", "a  b  c   d　",
       "Привет, мир!  ", "مرحبا بالعالم", "👩‍👩‍👧 x", "\n\n\n", "\r\n x\r\n", "a\n b", "x" * 3000, " '' 's", "aaaa bbbb" * 400, "<|endoftext|>", "ﬁ İ Å é"]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ByteBpe(path).ranks, special_tokens={})


def test_same_ids_as_the_library(path, library, sf001):
    import pyarrow.parquet as pq

    texts = ODD + pq.read_table(os.path.join(sf001, "documents.parquet"))["text"].to_pylist()[:300]
    found = [ids[a:b].tolist() for ids, ends in ByteBpe(path).encode(pa.array(texts)) for a, b in zip(ends[:-1], ends[1:])]
    assert len(found) == len(texts)
    for text, ids in zip(texts, found):
        assert ids == library.encode_ordinary(text or ""), repr(text)[:80]


def test_same_ids_with_all_kinds_of_white_space(path, library):
    rng = random.Random(2)
    parts = [chr(c) for c in range(0x250) if chr(c).isspace()] + list(" \u2003\u3000\x0b\x0b's.,9aé") + ["'s", "'ll", "ab"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(30_000)]
    found = [ids[a:b].tolist() for ids, ends in ByteBpe(path).encode(pa.array(texts)) for a, b in zip(ends[:-1], ends[1:])]
    assert found == [library.encode_ordinary(t) for t in texts]


def test_empty_table_and_repeated_rows(spark, path):
    docs = spark.createDataFrame([(1, "a b")] * 3, "doc_id long, text string")
    assert [bytes(r.text) for r in decode_tokens(encode_texts(docs, path), path).collect()] == [b"a b"] * 3
    assert encode_texts(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 7, 20000])
def test_perfect_hash_is_minimal(size):
    keys = np.random.default_rng(4).integers(0, 2**63, size, dtype=np.uint64)
    table = PerfectHash(keys)
    assert table.find(keys).tolist() == list(range(size)) and len(table.keys) == size
    assert (table.find(keys + np.uint64(1)) == -1).all()


def test_round_trip(spark, path):
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(ODD)], "doc_id long, text string, id int")
    for row in decode_tokens(encode_texts(docs, path), path).collect():
        assert bytes(row.text) == (ODD[row.doc_id] or "").encode()


def test_documents(spark, sf0001, library):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    rows = encoded_documents(spark, sf0001).collect()
    assert len(rows) == len(docs)
    for r in rows:
        ids = library.encode_ordinary(docs[r.doc_id])
        digest = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest, hashlib.sha256(docs[r.doc_id].encode()).hexdigest())
