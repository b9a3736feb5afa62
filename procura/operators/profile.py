"""Profiles of the order table and the change feed: counts, nulls, repeats, landing lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.functions import sql_text as S
from procura.functions.numeric import RATE_PLACES, to_decimal
from procura.operators.current import current_orders
from procura.operators.enrich import with_delivery_metrics
from procura.operators.ordering import with_global_order
from procura.operators.rollups import current_kpi_inputs
from procura.sources.schemas import ORDER_COLUMNS


def order_profile(orders: DataFrame) -> DataFrame:
    """One row: current orders, distinct supplier ids as written, first and last order date."""
    cur = current_orders(orders)
    return cur.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("supplier_id").alias("unique_suppliers"),
        F.min("po_date").alias("first_po_date"),
        F.max("po_date").alias("last_po_date"),
    )


ENRICHED_COLUMNS = ORDER_COLUMNS + ["total_value", "days_late", "on_time_flag"]
_DOUBLES = {"unit_cost", "defect_rate", "total_value"}


def null_counts(orders: DataFrame) -> DataFrame:
    """Missing values per column of the enriched current orders (NaN is missing)."""
    enriched = with_delivery_metrics(current_orders(orders))
    aggs = []
    for name in ENRICHED_COLUMNS:
        c = F.col(name)
        missing = c.isNull() | F.isnan(c) if name in _DOUBLES else c.isNull()
        aggs.append(F.count_if(missing).alias(name))
    counts = enriched.agg(*aggs)
    return counts.unpivot([], ENRICHED_COLUMNS, "column_name", "missing").select(
        "column_name", F.col("missing").cast("bigint")
    )


def overall_kpis(orders: DataFrame) -> DataFrame:
    """One row: late rate (1 - mean on-time flag) and mean defect rate, unrounded."""
    enriched = with_delivery_metrics(current_orders(orders))
    flag_sum = F.sum("on_time_flag").cast("double")
    flag_n = F.count("on_time_flag")
    defect = to_decimal(F.col("defect_rate"), RATE_PLACES)
    return enriched.agg(
        F.when(flag_n > 0, F.lit(1.0) - flag_sum / flag_n).alias("late_rate"),
        F.when(F.count(defect) > 0, F.sum(defect).cast("double") / F.count(defect)).alias(
            "mean_defect_rate"
        ),
    )


def repeated_order_report(orders: DataFrame) -> DataFrame:
    """Orders that landed more than once: rows, distinct rows, versions, first and last landing.

    Identical rows are counted in one aggregate (partial counts before the
    shuffle, so a burst of re-sends never gathers in one task); the per-order
    figures are a second aggregate of those distinct rows."""
    distinct_rows = orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_order = distinct_rows.groupBy("po_id").agg(
        F.sum("_copies").alias("landed_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("loaded_at").alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_order.filter(F.col("landed_rows") > 1).select(
        "po_id",
        F.col("landed_rows").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
        F.col("versions").cast("bigint"),
        "first_loaded_at",
        "last_loaded_at",
    )


def late_arrival_report(orders: DataFrame, late_days: int = 7) -> DataFrame:
    """Per load month: distinct rows landed, rows landing over ``late_days`` after their event, max lag."""
    rows = orders.dropDuplicates()
    event = F.coalesce("actual_delivery_date", "po_date")
    lag = F.datediff(F.to_date("loaded_at"), event)
    lagged = rows.select(F.date_format("loaded_at", "yyyy-MM").alias("load_month"), lag.alias("lag_days")).filter(
        F.col("lag_days").isNotNull()
    )
    return lagged.groupBy("load_month").agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_if(F.col("lag_days") > late_days).alias("late_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


def update_feed_lag_report(updates: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per update type: updates, updates arriving over ``late_hours`` late, max lag, out-of-order updates.

    An update is out of order when some update with a smaller update_id
    happened later.  The running maximum over update_id order is computed
    with range partitions, not a single-partition window."""
    rows = updates.dropDuplicates()
    # Subtracting times without a zone gives the same lag in every session time zone.
    lag = F.col("received_at") - F.col("updated_at")
    seconds = F.lit(0)
    for unit, length in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1)):
        seconds = seconds + F.extract(F.lit(unit), lag).cast("decimal(18,6)") * length
    with_prev = with_global_order(
        rows.select("update_id", "update_type", "updated_at", (seconds * 1_000_000).cast("bigint").alias("lag_us")),
        order=[F.col("update_id").asc()],
        max_before={"prev_max": F.col("updated_at")},
    )
    return with_prev.groupBy("update_type").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count_if(F.col("lag_us") > late_hours * 3600 * 1_000_000).alias("late_updates"),
        (F.max("lag_us") / F.lit(3600.0 * 1_000_000)).alias("max_lag_hours"),
        F.count_if(F.col("updated_at") < F.col("prev_max")).alias("out_of_order"),
    )


def reconcile_rollups(orders: DataFrame) -> DataFrame:
    """Do the supplier scorecard and monthly trends add up to the order fact?

    One row per rollup with its order count and spend, the fact's, and
    ``balanced``: counts equal and spends within half a cent per rollup row."""
    cells = current_kpi_inputs(orders).groupBy("supplier_key", "po_month", "category_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_value_dec").alias("spend")
    )
    # One pass over the small cell table gives the rows of both rollups and the fact's total.
    rows = cells.groupingSets([["supplier_key"], ["po_month", "category_key"], []], "supplier_key", "po_month", "category_key").agg(
        F.grouping_id().alias("level"), F.sum("n").alias("n"), F.coalesce(F.sum("spend"), F.lit(0)).alias("spend")
    )
    by_supplier = (F.col("level") == 3) & F.col("supplier_key").isNotNull()
    by_month = (F.col("level") == 4) & F.col("po_month").isNotNull() & F.col("category_key").isNotNull()

    def totals(kept: Column) -> list[Column]:
        spend = F.coalesce(F.sum(F.when(kept, F.col("spend"))), F.lit(0)).cast("decimal(30,2)")
        return [F.coalesce(F.sum(F.when(kept, F.col("n"))), F.lit(0)).alias("orders"), spend.alias("spend"), F.count_if(kept).alias("rows")]

    summed = rows.agg(
        F.struct(*totals(F.col("level") == 7)).alias("fact"),
        F.array(
            F.struct(F.lit("supplier_scorecard").alias("rollup"), *totals(by_supplier)),
            F.struct(F.lit("monthly_trends").alias("rollup"), *totals(by_month)),
        ).alias("rollups"),
    ).select("fact", F.explode("rollups").alias("r"))
    gap = F.abs(F.col("r.spend") - F.col("fact.spend"))
    return summed.select(
        "r.rollup",
        F.col("r.orders").alias("rollup_orders"),
        F.col("fact.orders").alias("fact_orders"),
        F.col("r.spend").cast("double").alias("rollup_spend"),
        F.col("fact.spend").cast("double").alias("fact_spend"),
        ((F.col("r.orders") == F.col("fact.orders")) & (gap <= F.col("r.rows") * F.lit("0.005").cast("decimal(4,3)"))).alias("balanced"),
    )


ORDER_PROFILE_SQL = S.with_clause(S.CURRENT) + """
select count(*)::bigint as total_orders, count(distinct supplier_id)::bigint as unique_suppliers,
  min(po_date) as first_po_date, max(po_date) as last_po_date from current_orders
"""

NULL_COUNTS_SQL = S.with_clause(S.CURRENT, S.ENRICHED) + """
, e as (select *, cast(value_dec as double) as total_value from enriched)
select column_name, missing::bigint as missing from (
  select 'po_id' as column_name, count(*) filter (where po_id is null) as missing from e
  union all select 'supplier_id', count(*) filter (where supplier_id is null) from e
  union all select 'category', count(*) filter (where category is null) from e
  union all select 'country_of_origin', count(*) filter (where country_of_origin is null) from e
  union all select 'po_date', count(*) filter (where po_date is null) from e
  union all select 'promised_delivery_date', count(*) filter (where promised_delivery_date is null) from e
  union all select 'actual_delivery_date', count(*) filter (where actual_delivery_date is null) from e
  union all select 'unit_cost', count(*) filter (where unit_cost is null or isnan(unit_cost)) from e
  union all select 'quantity', count(*) filter (where quantity is null) from e
  union all select 'defect_rate', count(*) filter (where defect_rate is null or isnan(defect_rate)) from e
  union all select 'total_value', count(*) filter (where total_value is null or isnan(total_value)) from e
  union all select 'days_late', count(*) filter (where days_late is null) from e
  union all select 'on_time_flag', count(*) filter (where on_time_flag is null) from e)
"""

OVERALL_KPIS_SQL = S.with_clause(S.CURRENT, S.ENRICHED) + """
select 1.0 - cast(sum(on_time_flag) as double) / count(on_time_flag) as late_rate,
  cast(sum(defect_dec) as double) / count(defect_dec) as mean_defect_rate from enriched
"""

REPEATED_ORDER_REPORT_SQL = """
with d as (select *, count(*) as copies from purchase_orders group by all)
select po_id, sum(copies)::bigint as landed_rows, count(*)::bigint as distinct_rows,
  count(distinct loaded_at)::bigint as versions, min(loaded_at) as first_loaded_at, max(loaded_at) as last_loaded_at
from d group by po_id having sum(copies) > 1
"""

LATE_ARRIVAL_REPORT_SQL = """
with d as (select distinct * from purchase_orders),
l as (select strftime(loaded_at, '%Y-%m') as load_month,
   date_diff('day', coalesce(actual_delivery_date, po_date), cast(loaded_at as date)) as lag_days from d)
select load_month, count(*)::bigint as rows_landed, count(*) filter (where lag_days > 7)::bigint as late_rows,
  max(lag_days)::int as max_lag_days
from l where lag_days is not null group by load_month
"""

UPDATE_FEED_LAG_REPORT_SQL = """
with d as (select distinct * from po_updates),
w as (select *, epoch_us(received_at) - epoch_us(updated_at) as lag_us,
   max(updated_at) over (order by update_id rows between unbounded preceding and 1 preceding) as prev_max from d)
select update_type, count(*)::bigint as updates, count(*) filter (where lag_us > 86400000000::bigint)::bigint as late_updates,
  max(lag_us)::double / 3600000000.0::double as max_lag_hours,
  count(*) filter (where updated_at < prev_max)::bigint as out_of_order
from w group by update_type
"""

RECONCILE_ROLLUPS_SQL = S.with_clause(S.CURRENT, S.ENRICHED) + """
, fact as (select count(*)::bigint as n, coalesce(sum(value_dec), 0) as spend from enriched),
s as (select coalesce(sum(value_dec), 0) as spend, count(*) as n from enriched where supplier_key is not null group by supplier_key),
m as (select coalesce(sum(value_dec), 0) as spend, count(*) as n from enriched
   where po_month is not null and category_key is not null group by po_month, category_key),
r as (select 'supplier_scorecard' as rollup, coalesce(sum(n), 0)::bigint as n, coalesce(sum(spend), 0) as spend, count(*) as k from s
   union all select 'monthly_trends', coalesce(sum(n), 0)::bigint, coalesce(sum(spend), 0), count(*) from m)
select rollup, r.n, fact.n, r.spend::double, fact.spend::double, r.n = fact.n and abs(r.spend - fact.spend) <= 0.005 * k from r, fact
"""
