"""Incremental supplier scorecard: new order files update only the suppliers they touch.

The store holds these tables under one folder:

* ``versions/batch=<n>``: the order versions of each batch, append-only and narrow: order id, load time,
  supplier, the inputs of the KPIs and a digest of the whole row;
* ``delta/v=<n>``: the change a batch makes to the KPI parts of the suppliers it touches;
* ``parts/v=<n>`` and ``scorecard/v=<n>``: the additive KPI parts per supplier
  (counts and exact sums) and the scorecard built from them, one version per batch.

A batch's effect is a delta: for the orders it touches, the parts of their
previous current version are subtracted and the parts of their new current
version added.  Sums are exact decimals, so subtraction is exact, and a later
version of an order replaces the earlier one even when it moves the order to
another supplier.  Only suppliers named in the delta get new scorecard rows;
the others are carried over.  Each batch scans the versions table once, to find
earlier versions of its orders; everything after that scan grows with the batch
and the number of suppliers.

Each version is written under its batch number, and a batch reads only
earlier batches, so re-running a batch after a failure rewrites the same
files with the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.operators.rollups import KPI_PARTS, attach_master, kpi_inputs, kpi_part_aggs, scorecard_measures
from procura.session import list_versions


VERSION_INPUTS = ["supplier_key", "on_time_flag", "days_late", "defect_dec", "total_value_dec", "cost_dec"]


def order_versions(batch: DataFrame) -> DataFrame:
    """The distinct order versions of a batch, with what the scorecard needs of them.

    Two 64-bit hashes of all columns, with different layouts, tell versions with equal load times apart.  Copies go before
    anything is computed of them: order columns compare faster than exact decimals."""
    values = [F.col(c) for c in sorted(batch.columns)]
    digest = F.struct(F.xxhash64(*[F.coalesce(v.cast("string"), F.lit("\0")) for v in values]).alias("a"),
                      F.xxhash64(F.to_json(F.struct(*values))).alias("b"))
    return kpi_inputs(batch.distinct().withColumn("digest", digest)).select("po_id", "loaded_at", "digest", *VERSION_INPUTS)


def _delta(touched: DataFrame) -> DataFrame:
    """KPI parts that the touched orders add to each supplier, from all their versions (``is_new``: of this batch).

    The versions of an order meet once and are sorted once, for all that is asked of them."""
    order = Window.partitionBy("po_id")
    same = Window.partitionBy("po_id", "loaded_at", "digest").orderBy("is_new")
    # A version sent again counts as known.
    versions = touched.filter(F.col("po_id").isNotNull()).repartition("po_id").withColumn("copy", F.row_number().over(same))
    latest = versions.filter(F.col("copy") == 1).withColumns({
        "latest": F.max("loaded_at").over(order),
        "latest_before": F.max(F.when(~F.col("is_new"), F.col("loaded_at"))).over(order),
    })
    counted = F.col("loaded_at") == F.col("latest")
    counted_before = ~F.col("is_new") & (F.col("loaded_at") == F.col("latest_before"))
    sign = counted.cast("int") - F.coalesce(counted_before, F.lit(False)).cast("int")
    changed = latest.withColumn("sign", sign).filter((F.col("sign") != 0) & F.col("supplier_key").isNotNull())
    parts = changed.groupBy("supplier_key", "sign").agg(*kpi_part_aggs())
    return _sum_parts(parts.select("supplier_key", *[(F.coalesce(F.col(p), F.lit(0)) * F.col("sign")).alias(p) for p in KPI_PARTS]))


def _sum_parts(df: DataFrame) -> DataFrame:
    return df.groupBy("supplier_key").agg(*[F.sum(p).alias(p) for p in KPI_PARTS])


def scorecard_from_parts(parts: DataFrame, master: DataFrame) -> DataFrame:
    kpis = parts.select(F.col("supplier_key").alias("supplier_id"), *scorecard_measures())
    return attach_master(kpis, master)


def refresh(spark: SparkSession, store: str, batch: DataFrame, batch_id: int, master: DataFrame) -> DataFrame:
    """Folds one batch of landed order rows into the store and returns the new scorecard version."""
    order_versions(batch).write.mode("overwrite").parquet(f"{store}/versions/batch={batch_id}")
    new = spark.read.parquet(f"{store}/versions/batch={batch_id}")
    touched = new.withColumn("is_new", F.lit(True))
    previous = [v for v in list_versions(spark, f"{store}/versions", "batch") if v < batch_id]
    if previous:
        landed = spark.read.parquet(*[f"{store}/versions/batch={v}" for v in previous])
        known = landed.join(new.select("po_id").distinct(), "po_id", "left_semi").withColumn("is_new", F.lit(False))
        touched = known.unionByName(touched)
    # One row per touched supplier; written once because both the parts and the scorecard below read it.
    delta = _delta(touched)
    delta.write.mode("overwrite").parquet(f"{store}/delta/v={batch_id}")
    delta = spark.read.parquet(f"{store}/delta/v={batch_id}")

    prior_parts = [v for v in list_versions(spark, f"{store}/parts", "v") if v < batch_id]
    if prior_parts:
        old_parts = spark.read.parquet(f"{store}/parts/v={max(prior_parts)}")
        parts = _sum_parts(old_parts.unionByName(delta))
        old_card = spark.read.parquet(f"{store}/scorecard/v={max(prior_parts)}")
    else:
        parts = delta
        old_card = None
    parts = parts.filter(F.col("n_orders") > 0)

    parts.write.mode("overwrite").parquet(f"{store}/parts/v={batch_id}")
    parts = spark.read.parquet(f"{store}/parts/v={batch_id}")

    affected = delta.select(F.col("supplier_key").alias("supplier_id"))
    fresh = scorecard_from_parts(parts.join(delta.select("supplier_key"), "supplier_key", "left_semi"), master)
    if old_card is not None:
        card = old_card.join(affected, "supplier_id", "left_anti").unionByName(fresh)
    else:
        card = fresh
    card.write.mode("overwrite").parquet(f"{store}/scorecard/v={batch_id}")
    return spark.read.parquet(f"{store}/scorecard/v={batch_id}")


def latest_scorecard(spark: SparkSession, store: str) -> DataFrame:
    versions = list_versions(spark, f"{store}/scorecard", "v")
    if not versions:
        raise FileNotFoundError(f"no scorecard version under {store}")
    return spark.read.parquet(f"{store}/scorecard/v={max(versions)}")


def refresh_in_batches(
    spark: SparkSession, store: str, orders: DataFrame, master: DataFrame, cutoffs: list[str]
) -> DataFrame:
    """Feeds ``orders`` to the store in batches split at the ``loaded_at`` cutoffs, then returns the scorecard."""
    bounds = [None, *cutoffs, None]
    start = max(list_versions(spark, f"{store}/versions", "batch"), default=-1) + 1
    for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("loaded_at") >= F.lit(lo).cast("timestamp_ntz"))
        if hi is not None:
            cond = cond & (F.col("loaded_at") < F.lit(hi).cast("timestamp_ntz"))
        refresh(spark, store, orders.filter(cond), start + i, master)
    return latest_scorecard(spark, store)
