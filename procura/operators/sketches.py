"""Cheap estimates at scale: distinct counts, quantiles, heavy hitters, sampled shares.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
Greenwald-Khanna summaries (``percentile_approx``); both merge partial
sketches before the shuffle, so memory per task is fixed whatever the group
size.  Heavy hitters are exact partial counts: one counter per supplier is
already a bounded state, and exact counts meet any error budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.functions import sql_text as S
from procura.functions.dates import month_label
from procura.functions.keys import category_key, supplier_key
from procura.functions.numeric import nan_to_null
from procura.functions.uniform import keyed_uniform
from procura.operators.current import current_orders

# Relative standard deviation of the distinct-count sketch: 1% keeps the
# estimate well inside a 5% error budget.
DISTINCT_RSD = 0.01
# Mergeable sketches of 2^14 bytes have a standard error of 0.8%.
SKETCH_LOG2_SIZE = 14
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_suppliers_per_month(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per order month, an estimate of the distinct supplier keys with current orders."""
    cur = current_orders(orders).select(month_label("po_date").alias("po_month"), supplier_key("supplier_id").alias("k"))
    cur = cur.filter(F.col("po_month").isNotNull() & F.col("k").isNotNull())
    return cur.groupBy("po_month").agg(F.approx_count_distinct("k", rsd).alias("est_suppliers"))


def monthly_supplier_sketches(orders: DataFrame, log2_size: int = SKETCH_LOG2_SIZE) -> DataFrame:
    """One row per order month: a mergeable sketch of the supplier keys with current orders, at most 2^log2_size bytes."""
    cur = current_orders(orders).select(month_label("po_date").alias("po_month"), supplier_key("supplier_id").alias("k"))
    return cur.where("po_month is not null and k is not null").groupBy("po_month").agg(F.hll_sketch_agg("k", log2_size).alias("suppliers"))


def distinct_suppliers_any_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct suppliers from ``first_month`` to ``last_month``, for every such pair of months.

    Reads only the monthly sketches, so its work depends on the number of months and not on that of orders."""
    so_far = F.collect_list("po_month").over(Window.orderBy("po_month"))
    spans = sketches.withColumn("so_far", so_far).select(F.explode("so_far").alias("first_month"), F.col("po_month").alias("last_month"), "suppliers")
    merged = F.hll_union_agg("suppliers").over(Window.partitionBy("first_month").orderBy("last_month"))
    return spans.select("first_month", "last_month", F.hll_sketch_estimate(merged).cast("double").alias("est_suppliers"))


def days_late_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per supplier key: count and approximate 50th, 90th and 99th percentiles of days late."""
    cur = current_orders(orders).select(
        supplier_key("supplier_id").alias("supplier_id"),
        F.datediff("actual_delivery_date", "promised_delivery_date").alias("d"),
    )
    cur = cur.filter(F.col("supplier_id").isNotNull() & F.col("d").isNotNull())
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    agg = cur.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "supplier_id",
        "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def unit_cost_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category key: count and approximate quartiles and 95th percentile of unit cost."""
    cur = current_orders(orders).select(
        category_key("category").alias("category"), nan_to_null(F.col("unit_cost")).alias("c")
    )
    cur = cur.filter(F.col("category").isNotNull() & F.col("c").isNotNull())
    q = F.percentile_approx("c", [0.25, 0.5, 0.75, 0.95], accuracy)
    agg = cur.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "category",
        "n",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        F.col("q")[3].alias("p95"),
    )


def heavy_hitter_suppliers(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Supplier keys holding at least ``share`` of all current orders with a key, with their counts."""
    keys = current_orders(orders).select(supplier_key("supplier_id").alias("supplier_id")).filter(
        F.col("supplier_id").isNotNull()
    )
    counts = keys.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("est_orders"))
    total = counts.agg(F.sum("est_orders")).scalar()
    # count >= share * N, compared in exact decimals.
    return counts.filter(
        F.col("est_orders").cast("decimal(38,10)") >= F.lit(str(share)).cast("decimal(20,10)") * total
    )


def sampled_on_time_estimate(
    orders: DataFrame, fraction: float = 0.01, seed: int = 42, salt: str = "kpi"
) -> DataFrame:
    """On-time share estimated from the current orders whose keyed uniform of po_id is below ``fraction``.

    The sample is taken on raw rows before the current-version reduction; it
    keeps or drops every row of an order together, so only about ``fraction``
    of the data is shuffled."""
    sampled = orders.filter(keyed_uniform(seed, salt, F.col("po_id")) < F.lit(fraction))
    cur = current_orders(sampled)
    both = F.col("actual_delivery_date").isNotNull() & F.col("promised_delivery_date").isNotNull()
    on_time = both & (F.col("actual_delivery_date") <= F.col("promised_delivery_date"))
    return cur.agg(
        F.count(F.lit(1)).alias("sampled_orders"),
        F.when(F.count_if(both) > 0, F.count_if(on_time) / F.count_if(both)).alias("est_on_time_share"),
    )


HEAVY_HITTER_SUPPLIERS_SQL = S.with_clause(S.CURRENT) + """
, c as (select upper(trim(supplier_id)) as supplier_id, count(*) as n from current_orders
   where upper(trim(supplier_id)) is not null group by 1)
select supplier_id, n::bigint as est_orders from c where n >= 0.01 * (select sum(n) from c)
"""

SAMPLED_ON_TIME_ESTIMATE_SQL = S.with_clause(S.CURRENT) + """
, s as (select * from current_orders
   where ((('0x' || substr(md5('42|kpi|' || po_id), 1, 13))::bigint)::double + 0.5) / 4503599627370496.0 < 0.01)
select count(*)::bigint as sampled_orders,
  case when count(*) filter (where actual_delivery_date is not null and promised_delivery_date is not null) = 0 then null
  else (count(*) filter (where actual_delivery_date <= promised_delivery_date))::double
     / count(*) filter (where actual_delivery_date is not null and promised_delivery_date is not null) end
  as est_on_time_share
from s
"""
