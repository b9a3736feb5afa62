"""Continuous ingest of landed order files into the order table, exactly once.

Each batch keeps the rows that no earlier batch has stored, so an identical
re-send is dropped and a file that lands late is kept whole.  Later versions of an
order differ in ``loaded_at`` and are kept.  A batch writes its own folder, which a
replay after a stop replaces: a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procura.sources.schemas import PURCHASE_ORDERS
from procura.streaming.common import read_batches, read_order_stream, run_available, store_new_rows


def ingest_orders(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, max_files: int | None = None):
    """Processes every order file now in ``landing_dir`` into ``table_dir`` and stops."""

    def store(batch: DataFrame, batch_id: int) -> None:
        store_new_rows(batch, batch_id, table_dir)

    query = (
        read_order_stream(spark, landing_dir, max_files)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    return run_available(query)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested order table (completed batches only)."""
    return read_batches(spark, table_dir, PURCHASE_ORDERS)
