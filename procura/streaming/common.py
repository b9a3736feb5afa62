"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from procura.session import list_versions
from procura.sources import schemas
from procura.sources.schemas import PURCHASE_ORDERS


#: Stored order rows also have the day they were loaded: Parquet skips data by days, but not by times without a zone.
STORED_ORDERS = T.StructType([*PURCHASE_ORDERS.fields, T.StructField("loaded_on", T.DateType())])


def read_order_stream(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    """Order files in a landing folder, as a stream with the declared order schema (oldest files first)."""
    reader = spark.readStream.schema(schemas.PURCHASE_ORDERS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(landing_dir)


def read_update_stream(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    """Change-feed files in a landing folder, as a stream with the declared feed schema."""
    reader = spark.readStream.schema(schemas.PO_UPDATES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(landing_dir)


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows of every completed batch in ``table_dir`` (of those before ``before``, if given)."""
    done = [n for n in list_versions(spark, table_dir, "batch") if before is None or n < before]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table_dir}/batch={n}" for n in done])


def read_loaded_orders(
    spark: SparkSession, table_dir: str, since: datetime.datetime, until: datetime.datetime | None = None, before: int | None = None
) -> DataFrame:
    """Stored order rows of the days from ``since`` to ``until``; data of other days is skipped."""
    day = F.col("loaded_on")
    wanted = day >= F.lit(since.date())
    if until is not None:
        wanted = wanted & (day <= F.lit(until.date()))
    # Rows stored without their day are always looked at.
    return read_batches(spark, table_dir, STORED_ORDERS, before).where(day.isNull() | wanted).drop("loaded_on")


def store_new_rows(batch: DataFrame, batch_id: int, table_dir: str) -> DataFrame:
    """Stores the rows of a batch that no earlier batch has, each once, and returns them.

    Only stored rows of the days on which the batch's rows were loaded are compared, since a re-sent row repeats its value.  Rows
    are never too late.  A batch that runs again replaces its own rows."""
    spark, schema = batch.sparkSession, PURCHASE_ORDERS
    batch = batch.select(*schema.fieldNames()).persist()
    try:
        low, high = batch.agg(F.min("loaded_at"), F.max("loaded_at")).first()
        new = batch.distinct() if low is None else batch.subtract(read_loaded_orders(spark, table_dir, low, high, before=int(batch_id)))
        path = f"{table_dir}/batch={int(batch_id)}"
        new.withColumn("loaded_on", F.to_date("loaded_at")).write.mode("overwrite").parquet(path)
    finally:
        batch.unpersist()
    return spark.read.schema(schema).parquet(path)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Waits for an ``availableNow`` query to finish and re-raises its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
