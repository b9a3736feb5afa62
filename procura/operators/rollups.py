"""Rollups of current orders: supplier, category, country and monthly KPIs.

Every rollup is one hash aggregate over order rows.  Spark computes partial
sums before the shuffle, so a supplier holding a third of all orders sends
one partial row per map task, not its orders.  Sums are exact decimals and
means are rounded half to even on the exact quotient, so results do not
depend on partitioning.  The additive parts (counts and sums) are exposed on
their own so that incremental refreshes can add and subtract them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.functions import sql_text as S
from procura.functions.dates import month_index, month_label
from procura.functions.keys import category_key, country_key, supplier_key
from procura.functions.numeric import PRICE_PLACES, RATE_PLACES, half_even, ratio_decimal_half_even, ratio_half_even, sum_to_double, to_decimal
from procura.operators.current import current_orders
from procura.operators.enrich import with_delivery_metrics

# Additive parts of the KPIs: every one is a count or an exact sum.
KPI_PARTS = [
    "n_orders",
    "n_on_time",
    "n_flagged",
    "sum_days_late",
    "n_days_late",
    "sum_defect",
    "n_defect",
    "sum_value",
    "sum_cost",
    "n_cost",
]


def kpi_inputs(orders: DataFrame) -> DataFrame:
    """Order rows with the per-row inputs of the KPIs and the grouping keys."""
    return with_delivery_metrics(orders, keep_exact_value=True).withColumns(
        {
            "defect_dec": to_decimal(F.col("defect_rate"), RATE_PLACES),
            "cost_dec": to_decimal(F.col("unit_cost"), PRICE_PLACES),
            "supplier_key": supplier_key("supplier_id"),
            "category_key": category_key("category"),
            "country_key": country_key("country_of_origin"),
            "po_month": month_label("po_date"),
        }
    )


def kpi_part_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("on_time_flag").cast("bigint").alias("n_on_time"),
        F.count("on_time_flag").alias("n_flagged"),
        F.sum(F.col("days_late").cast("bigint")).alias("sum_days_late"),
        F.count("days_late").alias("n_days_late"),
        F.sum("defect_dec").alias("sum_defect"),
        F.count("defect_dec").alias("n_defect"),
        F.sum("total_value_dec").alias("sum_value"),
        F.sum("cost_dec").alias("sum_cost"),
        F.count("cost_dec").alias("n_cost"),
    ]


def kpi_parts(inputs: DataFrame, keys: list[str]) -> DataFrame:
    """Additive KPI parts per group."""
    return inputs.groupBy(*keys).agg(*kpi_part_aggs())


def scorecard_measures() -> list[Column]:
    """Supplier-style measures from the additive parts; on_time_pct divides by all orders."""
    on_time = F.coalesce(F.col("n_on_time"), F.lit(0)).cast("bigint")
    return [
        F.col("n_orders").alias("total_orders"),
        on_time.alias("on_time_count"),
        ratio_half_even(F.col("sum_days_late"), F.col("n_days_late"), 2).alias("avg_days_late"),
        ratio_half_even(F.col("sum_defect"), F.col("n_defect"), 4, num_places=RATE_PLACES).alias("avg_defect_rate"),
        sum_to_double(F.col("sum_value")).alias("total_spend"),
        ratio_half_even(F.col("sum_cost"), F.col("n_cost"), 2, num_places=PRICE_PLACES).alias("avg_unit_cost"),
        ratio_half_even(on_time, F.col("n_orders"), 4).alias("on_time_pct"),
    ]


def trend_measures() -> list[Column]:
    """Monthly-trend measures: on_time_pct is the mean of the known flags."""
    return [
        F.col("n_orders").alias("order_count"),
        ratio_half_even(F.col("n_on_time"), F.col("n_flagged"), 4).alias("on_time_pct"),
        ratio_half_even(F.col("sum_days_late"), F.col("n_days_late"), 2).alias("avg_days_late"),
        ratio_half_even(F.col("sum_defect"), F.col("n_defect"), 4, num_places=RATE_PLACES).alias("avg_defect_rate"),
        sum_to_double(F.col("sum_value")).alias("total_spend"),
    ]


def current_kpi_inputs(orders: DataFrame) -> DataFrame:
    return kpi_inputs(current_orders(orders))


def supplier_kpi_parts(orders: DataFrame) -> DataFrame:
    inputs = current_kpi_inputs(orders).filter(F.col("supplier_key").isNotNull())
    return kpi_parts(inputs, ["supplier_key"])


def supplier_kpis(orders: DataFrame) -> DataFrame:
    """Per supplier key: orders, on-time count and share, lateness, defects, spend, unit cost."""
    parts = supplier_kpi_parts(orders)
    return parts.select(F.col("supplier_key").alias("supplier_id"), *scorecard_measures())


def attach_master(kpis: DataFrame, master: DataFrame) -> DataFrame:
    """KPI rows extended with the master's name, category, country and flag (null when unknown)."""
    attrs = master.select(
        F.col("supplier_id"),
        "supplier_name",
        "category",
        "country_of_origin",
        "is_underperformer",
    )
    return kpis.join(attrs, "supplier_id", "left")


def supplier_scorecard(orders: DataFrame, master: DataFrame) -> DataFrame:
    """The flagship scorecard: supplier KPIs joined to the supplier's master attributes.

    Aggregating before the join keeps the join at one row per supplier."""
    return attach_master(supplier_kpis(orders), master)


def monthly_trends(orders: DataFrame) -> DataFrame:
    """Per order month and category key: count, on-time share, lateness, defects, spend."""
    inputs = current_kpi_inputs(orders).filter(
        F.col("po_month").isNotNull() & F.col("category_key").isNotNull()
    )
    parts = kpi_parts(inputs, ["po_month", "category_key"])
    return parts.select("po_month", F.col("category_key").alias("category"), *trend_measures())


def category_scorecard(orders: DataFrame) -> DataFrame:
    """Supplier-style KPIs per normalised category."""
    inputs = current_kpi_inputs(orders).filter(F.col("category_key").isNotNull())
    return kpi_parts(inputs, ["category_key"]).select(F.col("category_key").alias("category"), *scorecard_measures())


def country_scorecard(orders: DataFrame) -> DataFrame:
    """Supplier-style KPIs per normalised country of origin."""
    inputs = current_kpi_inputs(orders).filter(F.col("country_key").isNotNull())
    return kpi_parts(inputs, ["country_key"]).select(
        F.col("country_key").alias("country_of_origin"), *scorecard_measures()
    )


def supplier_monthly_kpis(orders: DataFrame) -> DataFrame:
    """Per supplier key and order month: a monthly KPI time series."""
    inputs = current_kpi_inputs(orders).filter(F.col("supplier_key").isNotNull() & F.col("po_month").isNotNull())
    parts = kpi_parts(inputs, ["supplier_key", "po_month"])
    return parts.select(F.col("supplier_key").alias("supplier_id"), "po_month", *trend_measures())


def spend_by_country_category(orders: DataFrame) -> DataFrame:
    """Spend per category and country, with the country's share of the category's spend.

    The category totals are a second aggregate of the (small) pair table,
    joined back on the category key; no window gathers a category in one task."""
    inputs = current_kpi_inputs(orders).filter(F.col("category_key").isNotNull() & F.col("country_key").isNotNull())
    pairs = inputs.groupBy("category_key", "country_key").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_value_dec").alias("spend")
    )
    totals = pairs.groupBy("category_key").agg(F.sum("spend").alias("category_spend"))
    joined = pairs.join(totals, "category_key")
    spend = F.coalesce(F.col("spend"), F.lit(0))
    share = ratio_decimal_half_even(spend, F.col("category_spend"), 4, 2)
    return joined.select(
        F.col("category_key").alias("category"),
        F.col("country_key").alias("country_of_origin"),
        "order_count",
        sum_to_double(F.col("spend")).alias("total_spend"),
        share.alias("spend_share"),
    )


def cumulative_category_spend(orders: DataFrame) -> DataFrame:
    """Month spend and running year-to-date spend per category.

    The window runs over the monthly totals of one category and year, at
    most twelve rows, so no task holds more than a year of months."""
    inputs = current_kpi_inputs(orders).filter(F.col("po_date").isNotNull() & F.col("category_key").isNotNull())
    monthly = inputs.groupBy("category_key", "po_month").agg(
        F.coalesce(F.sum("total_value_dec"), F.lit(0)).cast("decimal(30,2)").alias("spend")
    )
    year = F.substring("po_month", 1, 4)
    w = Window.partitionBy("category_key", year).orderBy("po_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        F.col("category_key").alias("category"),
        "po_month",
        sum_to_double(F.col("spend")).alias("month_spend"),
        sum_to_double(F.sum("spend").over(w)).alias("ytd_spend"),
    )


def top_suppliers_by_spend(orders: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` suppliers by exact spend within each category, ties kept.

    ``rank() <= top`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most ``top`` rows (plus ties) per
    category instead of every supplier."""
    inputs = current_kpi_inputs(orders).filter(F.col("supplier_key").isNotNull() & F.col("category_key").isNotNull())
    spend = inputs.groupBy("category_key", "supplier_key").agg(
        F.coalesce(F.sum("total_value_dec"), F.lit(0)).cast("decimal(30,2)").alias("spend")
    )
    w = Window.partitionBy("category_key").orderBy(F.col("spend").desc())
    ranked = spend.withColumn("spend_rank", F.rank().over(w)).filter(F.col("spend_rank") <= top)
    return ranked.select(
        F.col("category_key").alias("category"),
        F.col("supplier_key").alias("supplier_id"),
        sum_to_double(F.col("spend")).alias("total_spend"),
        F.col("spend_rank").cast("int").alias("spend_rank"),
    )


def month_over_month_trends(orders: DataFrame) -> DataFrame:
    """Change of on-time share, lateness and spend against the same category's previous month.

    The previous month is found with an equi-join on (category, month - 1),
    so every category's series stays distributed."""
    trends = monthly_trends(orders).withColumn("m_idx", month_index(F.to_date(F.concat("po_month", F.lit("-01")))))
    prev = trends.select(
        "category",
        (F.col("m_idx") + 1).alias("m_idx"),
        F.col("on_time_pct").alias("prev_on_time_pct"),
        F.col("avg_days_late").alias("prev_avg_days_late"),
        F.col("total_spend").alias("prev_spend"),
    )
    j = trends.join(prev, ["category", "m_idx"], "left")
    on_time_change = (F.col("on_time_pct").cast("decimal(12,4)") - F.col("prev_on_time_pct").cast("decimal(12,4)"))
    late_change = F.col("avg_days_late").cast("decimal(20,2)") - F.col("prev_avg_days_late").cast("decimal(20,2)")
    spend_now = F.col("total_spend").cast("decimal(30,2)")
    spend_prev = F.col("prev_spend").cast("decimal(30,2)")
    spend_change = ratio_decimal_half_even(spend_now - spend_prev, spend_prev, 4, 2)
    return j.select(
        "po_month",
        "category",
        half_even(on_time_change, 4).alias("on_time_pct_change"),
        half_even(late_change, 2).alias("avg_days_late_change"),
        spend_change.alias("spend_change_pct"),
    )


def rolling_supplier_on_time(orders: DataFrame, months: int = 3) -> DataFrame:
    """Per supplier and active month, the on-time share over that month and the ``months - 1`` before.

    Monthly parts are computed first; the frame is a range over a month
    index within one supplier, so it spans calendar months, not rows."""
    inputs = current_kpi_inputs(orders).filter(F.col("supplier_key").isNotNull() & F.col("po_date").isNotNull())
    monthly = inputs.groupBy("supplier_key", "po_month").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("on_time_flag").cast("bigint").alias("on_time"),
        F.count("on_time_flag").alias("flagged"),
        F.min(month_index("po_date")).alias("m_idx"),
    )
    w = Window.partitionBy("supplier_key").orderBy("m_idx").rangeBetween(-(months - 1), 0)
    rolled = monthly.select(
        "supplier_key",
        "po_month",
        F.sum("n").over(w).alias("orders_3m"),
        F.sum("on_time").over(w).alias("on_time_3m"),
        F.sum("flagged").over(w).alias("flagged_3m"),
    )
    return rolled.select(
        F.col("supplier_key").alias("supplier_id"),
        "po_month",
        F.col("orders_3m").cast("bigint").alias("orders_3m"),
        ratio_half_even(F.coalesce(F.col("on_time_3m"), F.lit(0)), F.col("flagged_3m"), 4).alias("on_time_pct_3m"),
    )


def lead_time_stats(orders: DataFrame) -> DataFrame:
    """Promised lead time per category: count, min, max, mean and exact median."""
    cur = current_orders(orders)
    rows = cur.select(
        category_key("category").alias("category"),
        F.datediff("promised_delivery_date", "po_date").alias("lead"),
    ).filter(F.col("category").isNotNull() & F.col("lead").isNotNull())
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min("lead").alias("min_lead"),
        F.max("lead").alias("max_lead"),
        ratio_half_even(F.sum(F.col("lead").cast("bigint")), F.count("lead"), 2).alias("avg_lead"),
        F.median("lead").cast("double").alias("median_lead"),
    )


def delay_bucket(days_late: Column, actual: Column, promised: Column) -> Column:
    """Lateness bucket of one order."""
    return (
        F.when(actual.isNull(), F.lit("open"))
        .when(promised.isNull(), F.lit("unknown"))
        .when(days_late < 0, F.lit("early"))
        .when(days_late == 0, F.lit("on_time"))
        .when(days_late <= 7, F.lit("1-7"))
        .when(days_late <= 14, F.lit("8-14"))
        .when(days_late <= 30, F.lit("15-30"))
        .otherwise(F.lit("31+"))
    )


def delivery_delay_histogram(orders: DataFrame) -> DataFrame:
    """Order counts per category and lateness bucket."""
    cur = current_orders(orders)
    rows = cur.select(
        category_key("category").alias("category"),
        delay_bucket(
            F.datediff("actual_delivery_date", "promised_delivery_date"),
            F.col("actual_delivery_date"),
            F.col("promised_delivery_date"),
        ).alias("bucket"),
    ).filter(F.col("category").isNotNull())
    return rows.groupBy("category", "bucket").agg(F.count(F.lit(1)).alias("order_count"))


def defect_cost_by_supplier(orders: DataFrame) -> DataFrame:
    """Per supplier key: what defects cost, from current orders with a defect rate in [0, 1].

    defective_units is the sum of quantity x defect rate and defect_cost the
    sum of order value x defect rate, both exact decimals rounded half to even
    to 2 places; defect_cost_share is defect_cost over the value of those
    orders, to 4 places.  Rates outside [0, 1] break a quality rule and are
    left out rather than priced.  One partial aggregate per supplier, so a
    supplier holding most orders is combined map-side before the shuffle."""
    rows = kpi_inputs(current_orders(orders)).filter(
        F.col("supplier_key").isNotNull() & F.col("defect_dec").between(0, 1)
    )
    rate = F.col("defect_dec").cast("decimal(10,4)")
    parts = rows.groupBy("supplier_key").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum(rate * F.col("quantity").cast("decimal(12,0)")).alias("_units"),
        F.sum(rate * F.col("total_value_dec").cast("decimal(26,2)")).alias("_cost"),
        F.sum("total_value_dec").alias("_value"),
    )
    return parts.select(
        F.col("supplier_key").alias("supplier_id"),
        "delivered_orders",
        half_even(F.col("_units"), 2).alias("defective_units"),
        half_even(F.col("_cost"), 2).alias("defect_cost"),
        ratio_decimal_half_even(F.col("_cost"), F.col("_value"), 4, 6).alias("defect_cost_share"),
    )


def simple_supplier_kpis(orders: DataFrame) -> DataFrame:
    """supplier_id, total_orders, on_time_pct [4] and total_spend [2] per supplier key."""
    return supplier_kpis(orders).select("supplier_id", "total_orders", "on_time_pct", "total_spend")


def watchlist_performance(orders: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Delivery and spend record of every supplier on the audit watchlist."""
    listed = (
        watchlist.select(supplier_key("supplier_id").alias("supplier_id"), "reason", "added_on")
        .filter(F.col("supplier_id").isNotNull())
        .groupBy("supplier_id")
        .agg(F.array_sort(F.collect_set("reason")).alias("reasons"), F.min("added_on").alias("first_added"))
    )
    kpis = simple_supplier_kpis(orders)
    j = listed.join(kpis, "supplier_id", "left")
    return j.select(
        "supplier_id",
        "reasons",
        "first_added",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        "on_time_pct",
        "total_spend",
    )


# DuckDB statements stating the same results, for the tests.
_KPI_SELECT = f"""
  count(*)::bigint as total_orders,
  coalesce(sum(on_time_flag), 0)::bigint as on_time_count,
  {S.half_even_ratio('sum(days_late)', 'count(days_late)', 2)} as avg_days_late,
  {S.half_even_ratio('sum(defect_dec)', 'count(defect_dec)', 4, RATE_PLACES)} as avg_defect_rate,
  {S.money('sum(value_dec)')} as total_spend,
  {S.half_even_ratio('sum(cost_dec)', 'count(cost_dec)', 2, PRICE_PLACES)} as avg_unit_cost,
  {S.half_even_ratio('coalesce(sum(on_time_flag), 0)', 'count(*)', 4)} as on_time_pct"""

_TREND_SELECT = f"""
  count(*)::bigint as order_count,
  {S.half_even_ratio('sum(on_time_flag)', 'count(on_time_flag)', 4)} as on_time_pct,
  {S.half_even_ratio('sum(days_late)', 'count(days_late)', 2)} as avg_days_late,
  {S.half_even_ratio('sum(defect_dec)', 'count(defect_dec)', 4, RATE_PLACES)} as avg_defect_rate,
  {S.money('sum(value_dec)')} as total_spend"""

SUPPLIER_KPIS_SQL = S.with_clause(S.CURRENT, S.ENRICHED) + f"""
select supplier_key as supplier_id, {_KPI_SELECT}
from enriched where supplier_key is not null group by supplier_key
"""

SUPPLIER_SCORECARD_SQL = S.with_clause(S.CURRENT, S.ENRICHED) + f"""
, kpis as (select supplier_key as supplier_id, {_KPI_SELECT}
  from enriched where supplier_key is not null group by supplier_key)
select k.*, m.supplier_name, m.category, m.country_of_origin, m.is_underperformer
from kpis k left join supplier_master m on m.supplier_id = k.supplier_id
"""

MONTHLY_TRENDS_SQL = S.with_clause(S.CURRENT, S.ENRICHED) + f"""
select po_month, category_key as category, {_TREND_SELECT}
from enriched where po_month is not null and category_key is not null group by po_month, category_key
"""

CATEGORY_SCORECARD_SQL = S.with_clause(S.CURRENT, S.ENRICHED) + f"""
select category_key as category, {_KPI_SELECT}
from enriched where category_key is not null group by category_key
"""

COUNTRY_SCORECARD_SQL = S.with_clause(S.CURRENT, S.ENRICHED) + f"""
select country_key as country_of_origin, {_KPI_SELECT}
from enriched where country_key is not null group by country_key
"""

SUPPLIER_MONTHLY_KPIS_SQL = S.with_clause(S.CURRENT, S.ENRICHED) + f"""
select supplier_key as supplier_id, po_month, {_TREND_SELECT}
from enriched where supplier_key is not null and po_month is not null group by supplier_key, po_month
"""

SPEND_BY_COUNTRY_CATEGORY_SQL = S.with_clause(S.CURRENT, S.ENRICHED) + f"""
, pairs as (select category_key, country_key, count(*)::bigint as order_count, coalesce(sum(value_dec), 0) as spend
  from enriched where category_key is not null and country_key is not null group by 1, 2),
totals as (select category_key, sum(spend) as cat_spend from pairs group by 1)
select p.category_key as category, p.country_key as country_of_origin, p.order_count,
  cast(p.spend as double) as total_spend,
  {S.half_even_ratio('p.spend', 't.cat_spend', 4, 2)} as spend_share
from pairs p join totals t using (category_key)
"""

CUMULATIVE_CATEGORY_SPEND_SQL = S.with_clause(S.CURRENT, S.ENRICHED) + """
, monthly as (select category_key, po_month, coalesce(sum(value_dec), 0) as spend
  from enriched where po_date is not null and category_key is not null group by 1, 2)
select category_key as category, po_month, cast(spend as double) as month_spend,
  cast(sum(spend) over (partition by category_key, substr(po_month, 1, 4) order by po_month
       rows between unbounded preceding and current row) as double) as ytd_spend
from monthly
"""

TOP_SUPPLIERS_BY_SPEND_SQL = S.with_clause(S.CURRENT, S.ENRICHED) + """
, spend as (select category_key, supplier_key, coalesce(sum(value_dec), 0) as spend
  from enriched where supplier_key is not null and category_key is not null group by 1, 2),
ranked as (select *, rank() over (partition by category_key order by spend desc) as spend_rank from spend)
select category_key as category, supplier_key as supplier_id, cast(spend as double) as total_spend,
  spend_rank::int as spend_rank
from ranked where spend_rank <= 10
"""

LEAD_TIME_STATS_SQL = S.with_clause(S.CURRENT, S.ENRICHED) + f"""
, rows_ as (select category_key, date_diff('day', po_date, promised_delivery_date) as lead from enriched)
select category_key as category, count(*)::bigint as order_count, min(lead)::int as min_lead, max(lead)::int as max_lead,
  {S.half_even_ratio('sum(lead)', 'count(lead)', 2)} as avg_lead,
  cast(median(lead) as double) as median_lead
from rows_ where category_key is not null and lead is not null group by category_key
"""

DELIVERY_DELAY_HISTOGRAM_SQL = S.with_clause(S.CURRENT, S.ENRICHED) + """
select category_key as category,
  case when actual_delivery_date is null then 'open'
       when promised_delivery_date is null then 'unknown'
       when days_late < 0 then 'early' when days_late = 0 then 'on_time'
       when days_late <= 7 then '1-7' when days_late <= 14 then '8-14'
       when days_late <= 30 then '15-30' else '31+' end as bucket,
  count(*)::bigint as order_count
from enriched where category_key is not null group by 1, 2
"""

MONTH_OVER_MONTH_TRENDS_SQL = S.with_clause(S.CURRENT, S.ENRICHED) + f"""
, trends as (select po_month, category_key as category, {_TREND_SELECT}
  from enriched where po_month is not null and category_key is not null group by po_month, category_key),
t2 as (select *, strptime(po_month || '-01', '%Y-%m-%d')::date as m from trends)
select a.po_month, a.category,
  round(cast(a.on_time_pct as decimal(12,4)) - cast(b.on_time_pct as decimal(12,4)), 4)::double as on_time_pct_change,
  round(cast(a.avg_days_late as decimal(20,2)) - cast(b.avg_days_late as decimal(20,2)), 2)::double as avg_days_late_change,
  case when b.total_spend is null or b.total_spend = 0 then null else
    {S.half_even_ratio('cast(a.total_spend as decimal(30,2)) - cast(b.total_spend as decimal(30,2))', 'cast(b.total_spend as decimal(30,2))', 4, 2)} end
    as spend_change_pct
from t2 a left join t2 b on a.category = b.category and b.m = a.m - interval 1 month
"""

ROLLING_SUPPLIER_ON_TIME_SQL = S.with_clause(S.CURRENT, S.ENRICHED) + f"""
, monthly as (select supplier_key, po_month, year(min(po_date)) * 12 + month(min(po_date)) - 1 as m_idx,
   count(*) as n, sum(on_time_flag) as on_time, count(on_time_flag) as flagged
  from enriched where supplier_key is not null and po_date is not null group by 1, 2),
rolled as (select a.supplier_key, a.po_month, sum(b.n) as orders_3m, sum(b.on_time) as on_time_3m, sum(b.flagged) as flagged_3m
  from monthly a join monthly b on a.supplier_key = b.supplier_key and b.m_idx between a.m_idx - 2 and a.m_idx
  group by 1, 2)
select supplier_key as supplier_id, po_month, orders_3m::bigint as orders_3m,
  {S.half_even_ratio('coalesce(on_time_3m, 0)', 'flagged_3m', 4)} as on_time_pct_3m
from rolled
"""

WATCHLIST_PERFORMANCE_SQL = S.with_clause(S.CURRENT, S.ENRICHED) + f"""
, kpis as (select supplier_key as supplier_id, {_KPI_SELECT}
  from enriched where supplier_key is not null group by supplier_key),
listed as (select upper(trim(supplier_id)) as supplier_id, list_sort(list(distinct reason)) as reasons,
  min(added_on) as first_added from audit_watchlist where supplier_id is not null group by 1)
select l.supplier_id, l.reasons, l.first_added, coalesce(k.total_orders, 0)::bigint as total_orders,
  k.on_time_pct, k.total_spend
from listed l left join kpis k using (supplier_id)
"""

DEFECT_COST_BY_SUPPLIER_SQL = S.with_clause(S.CURRENT, S.ENRICHED) + f"""
, d as (select supplier_key, cast(defect_dec as decimal(10,4)) as rate, quantity, value_dec
  from enriched where supplier_key is not null and defect_dec between 0 and 1)
select supplier_key as supplier_id, count(*) as delivered_orders,
  {S.half_even_ratio("sum(rate * cast(quantity as decimal(12,0)))", "1", 2, 4)} as defective_units,
  {S.half_even_ratio("sum(rate * cast(value_dec as decimal(26,2)))", "1", 2, 6)} as defect_cost,
  {S.half_even_ratio("sum(rate * cast(value_dec as decimal(26,2)))", "sum(value_dec)", 4, 6)} as defect_cost_share
from d group by supplier_key
"""
