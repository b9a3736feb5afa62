"""Cleans and tokenizes a document corpus in five stages, each reading what the one before has written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.bpe import token_digests
from procura.llm.columns import read_table
from procura.llm.decontaminate import contamination_report
from procura.llm.line_dedup import remove_repeated_lines
from procura.llm.simhash import keep_one_of_each_group
from procura.llm.toxicity import toxicity_scores
from procura.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity_scores(docs, read_table(spark, tables_dir, "labels")).where("predicted = 0").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the multi-line passages that an earlier document has; n_chars follows the text left."""
    left = remove_repeated_lines(docs).select(docs.columns)
    return left.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else left


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark, not even with a few words changed."""
    report = contamination_report(docs, read_table(spark, tables_dir, "benchmark"))
    return report.where(~F.col("contaminated") & (F.size("near_items") == 0)).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts and digests of the documents left."""
    return token_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the stages to the documents table, writing each result to a folder shared by the cluster."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
