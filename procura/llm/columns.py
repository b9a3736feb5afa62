"""Small column helpers the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def read_table(spark, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Tells rows apart when ids are missing or repeat; rows equal in id and text share a key and get equal results."""
    return F.xxhash64(F.col(doc_id).cast("string"), F.col(text), F.col(doc_id).isNull())


def broadcast_if_small(df: DataFrame, most_bytes: int = 8 << 20) -> DataFrame:
    """``df`` marked for broadcast if its values take at most ``most_bytes`` as text, which is measured first."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= most_bytes else df
