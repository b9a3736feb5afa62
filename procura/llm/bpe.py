"""Byte-pair encoding of documents through a table of distinct words, and decoding through a table of pieces.

Spark deals out the documents; each task splits its texts into words, encodes every
word its worker process has not met yet once, and puts the ids in place by looking each position's
word up.  A word here is a stretch of text at whose ends the tokenizer always cuts,
so words encoded alone give the same ids as the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.columns import read_table

#: White space as the tokenizer's split pattern knows it (Unicode's White_Space property).
SPACE = "\t-\r \x85\xa0  -     　"
#: Letters before a punctuation mark, where the tokenizer always cuts; or a run of characters other than white space; both
#: with the space before them.  White space before a word goes up to the last character; then the rest.
WORD = re.compile(rf" ?[^\W\d_]++(?=[.,;:!?])| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
#: Words remembered by a worker process; beyond that it starts a new table, which costs time but changes no result.
TABLE_WORDS = 250_000
BATCH_ROWS = 256


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as the characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Encoder:
    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        import numpy as np
        from tokenizers import Tokenizer

        self.pack = lambda ids: np.asarray(ids, "<u4").tobytes()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(f"({'|'.join(sorted(added, key=len, reverse=True))})") if added else None
        self.table: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        if self.added is None or not self.added.search(text):
            return WORD.findall(text)
        parts = self.added.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else WORD.findall(part))]

    def encode(self, text: str) -> bytes:
        words = self.words(text)
        new = list(set(words).difference(self.table))
        if len(self.table) + len(new) > TABLE_WORDS:
            self.table = {}
            new = list(set(words))
        for word, coded in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False)):
            self.table[word] = self.pack(coded.ids)
        return b"".join(map(self.table.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> _Encoder:
    """The encoder of a worker process, whose tasks share its word table."""
    return _Encoder(tokenizer_json)


@lru_cache(maxsize=1)
def _pieces(tokenizer_json: str) -> dict[int, bytes]:
    """The bytes of each token id."""
    spec, byte = json.loads(tokenizer_json), _byte_of_char()
    named = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    return {i: b"".join(bytes([byte[c]]) if c in byte else c.encode() for c in word) for word, i in named.items()}


def _small(batches: Iterator) -> Iterator:
    """Batches of at most ``BATCH_ROWS`` rows, so that what a task makes from one stays small."""
    for batch in batches:
        yield from (batch.slice(i, BATCH_ROWS) for i in range(0, batch.num_rows, BATCH_ROWS))


def _tokenizer_json(tokenizer_file: str | None) -> str:
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def _encoded(batches: Iterator, tokenizer_json: str) -> Iterator:
    """Batches of (doc_id, text) as (doc_id, ids)."""
    import pyarrow as pa

    encoder = _encoder(tokenizer_json)
    for batch in _small(batches):
        ids = [encoder.encode(t.as_py() or "") for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])


def _decoded(batches: Iterator, tokenizer_json: str) -> Iterator:
    """Batches of (doc_id, ids) with the text added."""
    import numpy as np
    import pyarrow as pa

    piece = _pieces(tokenizer_json)
    for batch in _small(batches):
        texts = [b"".join(map(piece.__getitem__, np.frombuffer(x.as_py(), "<u4").tolist())).decode("utf-8", "replace") for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])


def _mapped(df: DataFrame, step: Callable[[Iterator, str], Iterator], tokenizer_file: str | None, columns: str) -> DataFrame:
    source = df.sparkSession.sparkContext.broadcast(_tokenizer_json(tokenizer_file))
    kind = df.schema["doc_id"].dataType.simpleString()
    return df.mapInArrow(lambda batches: step(batches, source.value), f"doc_id {kind}, {columns}")


def encode(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` of each row: the token ids of its text as little-endian unsigned 32-bit integers.

    The ids equal those the tokenizers library gives for the whole text without added special tokens.  A null text
    counts as empty and has no ids.  ``tokenizer_file`` is a byte-level BPE file of that library, read by the driver
    (default: byte_bpe_50k.json in the folder TOKENIZER_DIR)."""
    return _mapped(docs.select("doc_id", "text"), _encoded, tokenizer_file, "ids binary")


def decode(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``encoded`` with ``text``: the pieces of its ids joined, bytes that are no valid UTF-8 replaced."""
    return _mapped(encoded.select("doc_id", "ids"), _decoded, tokenizer_file, "ids binary, text string")


def round_trip(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``decode(encode(docs))`` in one pass, with one Python process per task instead of two."""
    both = lambda batches, tokenizer_json: _decoded(_encoded(batches, tokenizer_json), tokenizer_json)
    return _mapped(docs.select("doc_id", "text"), both, tokenizer_file, "ids binary, text string")


def token_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Per row: doc_id, n_tokens, and SHA-256 digests of its ids and of the text decoded from them."""
    return round_trip(docs, tokenizer_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(read_table(spark, tables_dir, "documents"))
