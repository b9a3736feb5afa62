"""Token ids and decoded texts against the tokenizers library on whole texts."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from procura.llm.bpe import decode, encode, token_digests
from tests.llm.texts import SCHEMA, documents, table

ODD = [
    "  two  spaces\t\ttab \n\n line  ", "don't we'll I'M 'tis", "a<|endoftext|>b <|endoftext|> <|endoftext|>", "   wide　spaces\u0085 x",
    "日本語 テキスト 😀😀 é", "\x1c\x1d\x1f odd \x00 controls ​ zero﻿", "x" * 5000, "9 99 999,999.9", " \n x", "\r\n\r\n", "  ᠎ y",
]


def test_ids_and_texts_equal_the_whole_text_encoding(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    rows = documents(7) + [(10_000 + i, t) for i, t in enumerate(ODD)]
    found = {r["doc_id"]: r for r in decode(encode(table(spark, rows))).collect()}
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[doc_id]["ids"], "<u4").tolist() == ids, text
        assert found[doc_id]["text"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_empty_table_and_null_text(spark):
    assert token_digests(spark.createDataFrame([], SCHEMA)).count() == 0
    row = token_digests(table(spark, [(1, None)])).first()
    assert row["n_tokens"] == 0 and row["ids_sha256"] == row["decoded_sha256"]
