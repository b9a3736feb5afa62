"""Supplier KPIs maintained as order files stream in.

Each micro-batch is folded into an incremental scorecard store: the
additive KPI parts of the orders it touches are replaced, so a later
version of an order replaces its earlier one.  The batch id names every file
the batch writes, which makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procura.plans.incremental import latest_scorecard, refresh
from procura.sources.schemas import SUPPLIER_KPIS
from procura.streaming.common import read_order_stream, run_available


def stream_supplier_scorecard(
    spark: SparkSession,
    landing_dir: str,
    store: str,
    checkpoint_dir: str,
    master: DataFrame,
    max_files: int | None = None,
):
    """Processes every order file now in ``landing_dir`` into the scorecard store and stops."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        refresh(spark, store, batch, int(batch_id), master)

    query = (
        read_order_stream(spark, landing_dir, max_files)
        .writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    return run_available(query)


def current_kpis(spark: SparkSession, store: str) -> DataFrame:
    """The supplier KPI columns of the latest scorecard version."""
    return latest_scorecard(spark, store).select(*SUPPLIER_KPIS.fieldNames())
