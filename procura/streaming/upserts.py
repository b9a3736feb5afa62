"""The change feed applied to the order table batch by batch.

Each micro-batch appends its changes as ``changes/batch=<n>``, so it writes as
much as it received.  ``state/v=<n>`` is the order table with the changes of
batches below n merged in; reading merges the later ones.  The merge keeps,
per field, the value with the greatest (updated_at, update_id), so a replayed
batch, a re-sent update or a batch arriving out of order leaves the table as
the batch merge of the whole feed would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procura.operators.changes import apply_updates, initial_state, published
from procura.operators.current import current_orders
from procura.session import list_versions
from procura.sources.schemas import PO_UPDATES
from procura.streaming.common import read_update_stream, run_available


def stream_order_upserts(
    spark: SparkSession,
    orders: DataFrame,
    landing_dir: str,
    store: str,
    checkpoint_dir: str,
    max_files: int | None = None,
):
    """Adds every change-feed file now in ``landing_dir`` to the stored order table and stops."""
    if not list_versions(spark, f"{store}/state", "v"):
        initial_state(current_orders(orders)).write.mode("overwrite").parquet(f"{store}/state/v=0")

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates().write.mode("overwrite").parquet(f"{store}/changes/batch={int(batch_id)}")

    query = (
        read_update_stream(spark, landing_dir, max_files)
        .writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    return run_available(query)


def _merged_state(spark: SparkSession, store: str, folded: int) -> DataFrame:
    """State version ``folded`` with the changes of all later batches merged in."""
    state = spark.read.parquet(f"{store}/state/v={folded}")
    later = [n for n in list_versions(spark, f"{store}/changes", "batch") if n >= folded]
    if not later:
        return state
    return apply_updates(state, spark.read.schema(PO_UPDATES).parquet(*[f"{store}/changes/batch={n}" for n in later]))


def merged_orders(spark: SparkSession, store: str) -> DataFrame:
    """The merged order table as of the last batch: ten order columns and last_changed_at."""
    return published(_merged_state(spark, store, max(list_versions(spark, f"{store}/state", "v"))))


def compact_orders(spark: SparkSession, store: str) -> None:
    """Folds the changes so far into a new version of the order table, so that reading merges fewer of them.

    Run it between runs of the stream, as often as reading gets slow: it rewrites the order table."""
    folded = max(list_versions(spark, f"{store}/state", "v"))
    upto = max(list_versions(spark, f"{store}/changes", "batch"), default=-1) + 1
    if upto > folded:
        _merged_state(spark, store, folded).write.mode("overwrite").parquet(f"{store}/state/v={upto}")
