"""Monthly trends by order month and category, closed by a watermark.

The watermark is the latest order month seen minus ``allowed_lateness``.  Order
dates after the row was loaded are mistakes and don't move it.  A month is published once, when the watermark passes its first day, with the measures of
the batch monthly trends over the orders known by then: each order counts
once, in its latest version.  Rows that land after their month closed
do not change it.

The store keeps the landed rows (``rows``), each batch's latest order month
(``seen``) and the months it closed (``closed``), all named after the batch,
which makes a replayed batch harmless.  The landed rows are read when a month
closes, not with every batch, and then only as far back as that month's orders landed.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.operators.rollups import monthly_trends
from procura.sources.schemas import MONTHLY_TRENDS, PURCHASE_ORDERS
from procura.streaming.common import read_batches, read_loaded_orders, read_order_stream, run_available, store_new_rows

SEEN = T.StructType([T.StructField("latest_month", T.DateType())])


def _first_month(day: datetime.date) -> datetime.date:
    """The first day of a month that is ``day`` or follows it."""
    return day if day.day == 1 else (day.replace(day=1) + datetime.timedelta(days=31)).replace(day=1)


def _trends_of_months(spark: SparkSession, rows_dir: str, start: datetime.date | None, end: datetime.date, before: int) -> DataFrame:
    """Monthly trends of the months that begin from ``start`` to before ``end``, over the batches below ``before``.

    Only orders with a row in these months can count there, and only rows that landed since the first of those can
    replace it.  So data that landed earlier is skipped, and a month's work doesn't grow with the history before it."""
    inside = F.col("po_date") < F.lit(_first_month(end))
    if start is not None:
        inside = inside & (F.col("po_date") >= F.lit(_first_month(start)))
    touched = read_batches(spark, rows_dir, PURCHASE_ORDERS, before).where(inside)
    since = touched.agg(F.min("loaded_at")).first()[0]
    if since is None:
        return spark.createDataFrame([], MONTHLY_TRENDS)
    versions = read_loaded_orders(spark, rows_dir, since, before=before).join(touched.select("po_id").distinct(), "po_id", "left_semi")
    month = F.to_date(F.concat("po_month", F.lit("-01")))
    trends = monthly_trends(versions).filter(month < F.lit(end))
    return trends if start is None else trends.filter(month >= F.lit(start))


def stream_monthly_trends(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    allowed_lateness: int = 62,
    max_files: int | None = None,
):
    """Processes every order file now in ``landing_dir``; months closed by ``allowed_lateness`` days are added to ``table_dir``."""

    def watermark(before: int):
        """The watermark after the batches below ``before``; None when no order date was seen."""
        latest = F.date_sub(F.max("latest_month"), allowed_lateness)
        return read_batches(spark, f"{table_dir}/seen", SEEN, before).agg(latest).first()[0]

    def close(batch: DataFrame, batch_id: int) -> None:
        n = int(batch_id)
        new = store_new_rows(batch, n, f"{table_dir}/rows")
        mistaken = F.coalesce(F.col("po_date") > F.to_date("loaded_at"), F.lit(False))
        latest = new.where(~mistaken).agg(F.trunc(F.max("po_date"), "month").alias("latest_month"))
        latest.coalesce(1).write.mode("overwrite").parquet(f"{table_dir}/seen/batch={n}")
        closed_before, closed_now = watermark(n), watermark(n + 1)
        if closed_now is None or closed_now == closed_before:
            return
        trends = _trends_of_months(spark, f"{table_dir}/rows", closed_before, closed_now, n + 1)
        trends.write.mode("overwrite").parquet(f"{table_dir}/closed/batch={n}")

    query = (
        read_order_stream(spark, landing_dir, max_files)
        .writeStream.foreachBatch(close)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    return run_available(query)


def read_closed_months(spark: SparkSession, table_dir: str) -> DataFrame:
    """The trends of every month closed so far."""
    return read_batches(spark, f"{table_dir}/closed", MONTHLY_TRENDS)
