"""Token files: search against plain arrays, and the round trip of documents."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skytiles.llm import token_files as T
from skytiles.llm.tokens import tokenizer_file


@pytest.mark.parametrize("size,top", [(5000, 70000), (3000, 3), (1, 1), (0, 1)])
def test_access_count_and_find(monkeypatch, size, top):
    monkeypatch.setattr(T, "BLOCK", 512)
    ids = np.random.default_rng(2).integers(0, top, size)
    out = pa.BufferOutputStream()
    T.write_tokens(out, ids, np.array([4, 9]), np.array([0, size // 2]))
    file = T.TokenFile(pa.BufferReader(out.getvalue()))
    assert file.ids().tolist() == ids.tolist() and file.documents.tolist() == [4, 9] and len(file) == size
    for place in range(0, size, 97):
        token = int(ids[place])
        assert file[place] == token
        assert file.count(token, place) == (ids[:place] == token).sum() and file.count(token) == (ids == token).sum()
        assert file.find(token, file.count(token, place)) == place
    assert file.count(10**6) == 0


def test_documents_come_back_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(T, "FILE_TOKENS", 50)
    rows = [(i * 7 % 101, f"Text {i}: " + "wörd " * (i % 13)) for i in range(101)] + [(200, None), (201, ""), (202, "日本 x"), (203, "word " * 20000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, start int")
    path = tokenizer_file("word_bpe_49k.json")
    found = sorted(tuple(r) for r in T.read_token_files(T.write_token_files(docs, str(tmp_path), path)).collect())
    library, start, want = Tokenizer.from_file(path), 0, []
    for i, text in sorted(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert found == want


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert T.read_token_files(T.write_token_files(docs, str(tmp_path), tokenizer_file("word_bpe_49k.json"))).count() == 0
