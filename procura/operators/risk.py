"""Rule-based risk: late-delivery probabilities and expected defect bands.

The supplier's contracted on-time rate r is divided by the seasonal delay
multiplier m of the order month:

    p_delay            = 1 - min(1, r / m)
    p_late             = p_delay + 0.4 * (1 - p_delay)
    expected_days_late = p_delay * (15 if flagged underperformer else 4, + 2.5 in peak months)

0.4 is the chance that an order that is not delayed still lands after its
promise; 15 and 4 are the mean delays of flagged and other suppliers; 2.5
is the mean extra peak-season delay.  Values are computed in decimals and
rounded half to even, so ties round the same way on every engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.functions import sql_text as S
from procura.functions.dates import month_label
from procura.functions.keys import supplier_key
from procura.functions.numeric import RATE_PLACES, fraction_half_even, half_even, nan_to_null, ratio_half_even
from procura.operators.current import current_orders
from procura.operators.enrich import total_value_exact
from procura.operators.joins import bounded_broadcast

PEAK_MONTHS = (10, 11, 12)
# Rule constants of the risk model: on-time share of orders that are not delayed,
# mean added days for flagged and other suppliers, and the mean peak-season extra.
NOT_DELAYED_LATE_SHARE = "0.4"
FLAGGED_MEAN_DELAY = "15"
OTHER_MEAN_DELAY = "4"
PEAK_EXTRA_DELAY = "2.5"

# Rates and multipliers have at most 4 places; these types keep 13-14 places in
# every intermediate result, well inside Spark's 38-digit decimals.
_RATE = "decimal(12,8)"
_PROB = "decimal(16,14)"


def _dec(value: str, t: str = "decimal(4,1)") -> Column:
    return F.lit(value).cast(t)


def with_supplier_and_season(cur: DataFrame, master: DataFrame, seasons: DataFrame) -> DataFrame:
    """Adds the master row matching the trimmed, upper-cased supplier id and the month's multiplier."""
    attrs = master.select(
        F.col("supplier_id").alias("_key"),
        F.col("base_on_time_rate").alias("_r"),
        F.col("base_defect_rate").alias("_b"),
        F.col("is_underperformer").alias("_flagged"),
        F.col("country_of_origin").alias("_country"),
        F.lit(True).alias("_known"),
    )
    s = seasons.select(F.col("month").alias("_month"), F.col("delay_multiplier").alias("_m"))
    j = cur.withColumn("_key", supplier_key("supplier_id")).join(attrs, "_key", "left")
    j = j.withColumn("_month", F.month("po_date")).join(bounded_broadcast(s), "_month", "left")
    return j.withColumn("_known", F.coalesce("_known", F.lit(False)))


def _mean_delay_days(peak_months=PEAK_MONTHS) -> Column:
    """Mean days that a delayed order is late, by supplier flag and month."""
    base = F.when(F.col("_flagged"), _dec(FLAGGED_MEAN_DELAY)).otherwise(_dec(OTHER_MEAN_DELAY))
    peak = F.month("po_date").isin([int(x) for x in peak_months])
    return base + F.when(peak, _dec(PEAK_EXTRA_DELAY)).otherwise(_dec("0"))


def risk_columns(peak_months=PEAK_MONTHS) -> dict[str, Column]:
    """Exact p_delay, p_late and expected days late; null without a supplier or order month."""
    r = nan_to_null(F.col("_r")).cast(_RATE)
    m = nan_to_null(F.col("_m")).cast(_RATE)
    valid = F.col("_known") & F.col("po_date").isNotNull()
    one = _dec("1", "decimal(1,0)")
    p_delay = F.when(valid & (m != 0), (one - F.least(one, r / m)).cast(_PROB))
    p_late = (p_delay + _dec(NOT_DELAYED_LATE_SHARE) * (one - p_delay)).cast(_PROB)
    return {"_p_delay": p_delay, "_p_late": p_late, "_exp_days": (p_delay * _mean_delay_days(peak_months)).cast("decimal(18,14)")}


def late_risk(orders: DataFrame, master: DataFrame, seasons: DataFrame) -> DataFrame:
    """Every current order with p_delay, p_late and expected_days_late to 4 places.

    With q = min(m, r), the values are (m - q) / m, (m - 0.6 q) / m and days * (m - q) / m.  They are
    rounded once, as fractions of whole numbers, so that exact ties go to the even side.  All are null
    without a supplier, an order month or a positive multiplier."""
    scored = with_supplier_and_season(current_orders(orders), master, seasons)
    # Each step has columns of its own: a fraction names its numbers many times, and would work them out as often.
    scored = scored.withColumns({c: F.round(nan_to_null(F.col(c)) * 10**RATE_PLACES).cast("bigint") for c in ("_r", "_m")})
    m, least = F.col("_m"), F.least("_m", "_r")
    known = F.col("_known") & F.col("po_date").isNotNull() & F.col("_r").isNotNull()
    scored = scored.select(
        "po_id", "loaded_at", F.when(known, m).alias("_m"), F.when(known, m * 10).alias("_tenths"), (m - least).alias("_gap"),
        (m * 10 - least * int(10 * (1 - float(NOT_DELAYED_LATE_SHARE)))).alias("_late_tenths"),
        ((m - least) * (_mean_delay_days() * 10).cast("bigint")).alias("_day_tenths"),
    )
    return scored.select(
        "po_id",
        "loaded_at",
        fraction_half_even(F.col("_gap"), F.col("_m"), 4).alias("p_delay"),
        fraction_half_even(F.col("_late_tenths"), F.col("_tenths"), 4).alias("p_late"),
        fraction_half_even(F.col("_day_tenths"), F.col("_tenths"), 4).alias("expected_days_late"),
    )


def _scored_months(rows: DataFrame, master: DataFrame, seasons: DataFrame, *measures: Column) -> DataFrame:
    """``measures`` of order rows per supplier and order month, with the risk columns of each pair.

    Risk depends on these two alone, so the rows are summed before they meet the master: the join
    never gathers the orders of a large supplier in one task."""
    months = rows.filter(F.col("po_date").isNotNull()).groupBy(
        supplier_key("supplier_id").alias("supplier_id"), F.trunc("po_date", "month").alias("po_date")
    )
    scored = with_supplier_and_season(months.agg(F.count(F.lit(1)).alias("_n"), *measures), master, seasons)
    return scored.filter("_known").withColumns(risk_columns())


def open_order_risk(orders: DataFrame, master: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per supplier: open orders, expected number of them arriving late and expected late days."""
    open_ = _scored_months(current_orders(orders).filter(F.col("actual_delivery_date").isNull()), master, seasons)
    n = F.col("_n").cast("decimal(15,0)")
    return open_.groupBy(F.col("_key").alias("supplier_id")).agg(
        F.sum("_n").alias("open_orders"),
        F.sum(n * F.col("_p_late")).cast("double").alias("expected_late_orders"),
        F.sum(n * F.col("_exp_days")).cast("double").alias("expected_days_late"),
    )


def open_exposure_by_country(orders: DataFrame, master: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per supplier country: open orders, their value and the value expected to arrive late."""
    value = total_value_exact().cast("decimal(18,2)")
    open_ = current_orders(orders).filter(F.col("actual_delivery_date").isNull()).withColumn("_value", value)
    months = _scored_months(
        open_.filter(F.col("_value").isNotNull()), master, seasons, F.sum("_value").cast("decimal(20,2)").alias("_value")
    )
    return months.groupBy(F.col("_country").alias("country_of_origin")).agg(
        F.sum("_n").alias("open_orders"),
        half_even(F.sum("_value"), 2).alias("open_value"),
        half_even(F.sum(F.col("_value") * F.col("_p_late")), 2).alias("expected_late_value"),
    )


def late_risk_calibration(orders: DataFrame, master: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per order month: mean predicted p_late against the observed share of late deliveries."""
    delivered = current_orders(orders).filter(
        F.col("promised_delivery_date").isNotNull() & F.col("actual_delivery_date").isNotNull()
    )
    late = F.count_if(F.col("actual_delivery_date") > F.col("promised_delivery_date"))
    months = _scored_months(delivered, master, seasons, late.alias("_late"))
    n = F.col("_n").cast("decimal(15,0)")
    scored = F.sum(F.when(F.col("_p_late").isNotNull(), F.col("_n")))
    return months.groupBy(month_label("po_date").alias("po_month")).agg(
        F.sum("_n").alias("scored_orders"),
        (F.sum(n * F.col("_p_late")).cast("double") / scored).alias("mean_p_late"),
        (F.sum("_late").cast("double") / F.sum("_n")).alias("observed_late_share"),
    )


# Defect-band tiers: escalating suppliers' band grows with time since the start date.
ESCALATING_IDS = ("SUP-007",)
BAND_START = "2023-01-01"


def defect_band_columns(escalating_ids=ESCALATING_IDS, start: str = BAND_START) -> dict[str, Column]:
    """defect_lo, defect_hi (4 places, half to even) and out_of_band for the order's tier.

    Escalating: b * e * [0.9, 1.1], at most 0.35, e = 1 + days since start / 30 / 18 * 4.
    Flagged underperformer: b * [1.5, 3.0], at most 0.30.  Otherwise b * [0.8, 1.2], at least 0.001."""
    b = nan_to_null(F.col("_b")).cast("decimal(20,8)")
    days = F.datediff(F.col("po_date"), F.lit(start).cast("date")).cast("decimal(10,0)")
    # e = 1 + days * 4 / 540 = (135 + days) / 135, kept as a fraction until the end.
    e_num = F.lit(135).cast("decimal(10,0)") + days
    escalating = F.col("_key").isin([s.strip().upper() for s in escalating_ids])

    def clamp_hi(x: Column, cap: str) -> Column:
        return F.when(x.isNotNull(), F.least(x, F.lit(cap).cast("decimal(10,4)")))

    def clamp_lo(x: Column, floor: str) -> Column:
        return F.when(x.isNotNull(), F.greatest(x, F.lit(floor).cast("decimal(10,4)")))

    def tiered(esc_factor: str, flagged_factor: str, healthy_factor: str) -> Column:
        esc_num = (b * F.lit(esc_factor).cast("decimal(4,2)") * e_num).cast("decimal(22,10)")
        esc = clamp_hi(esc_num / F.lit(135).cast("decimal(3,0)"), "0.35")
        flagged = clamp_hi(b * F.lit(flagged_factor).cast("decimal(4,2)"), "0.30")
        healthy = clamp_lo(b * F.lit(healthy_factor).cast("decimal(4,2)"), "0.001")
        chosen = F.when(escalating, esc).when(F.col("_flagged"), flagged).otherwise(healthy)
        return F.when(F.col("_known") & F.col("po_date").isNotNull(), F.bround(chosen, 4).cast("double") + F.lit(0.0))

    lo = tiered("0.9", "1.5", "0.8")
    hi = tiered("1.1", "3.0", "1.2")
    rate = nan_to_null(F.col("defect_rate"))
    return {"defect_lo": lo, "defect_hi": hi, "_rate": rate}


def with_defect_band(
    cur: DataFrame, master: DataFrame, escalating_ids=ESCALATING_IDS, start: str = BAND_START
) -> DataFrame:
    """Adds the defect band of each row's supplier and order date, and whether its defect rate is outside."""
    attrs = master.select(
        F.col("supplier_id").alias("_key"),
        F.col("base_defect_rate").alias("_b"),
        F.col("is_underperformer").alias("_flagged"),
        F.lit(True).alias("_known"),
    )
    j = cur.withColumn("_key", supplier_key("supplier_id")).join(attrs, "_key", "left")
    j = j.withColumn("_known", F.coalesce("_known", F.lit(False)))
    j = j.withColumns(defect_band_columns(escalating_ids, start))
    out_of_band = (F.col("_rate") < F.col("defect_lo")) | (F.col("_rate") > F.col("defect_hi"))
    out_of_band = F.when(F.col("_rate").isNotNull() & F.col("defect_lo").isNotNull() & F.col("defect_hi").isNotNull(),
                         out_of_band)
    return j.withColumn("out_of_band", out_of_band)


def defect_bands(orders: DataFrame, master: DataFrame, escalating_ids=ESCALATING_IDS, start: str = BAND_START) -> DataFrame:
    """Every current order with the defect band of its supplier's tier and whether it falls outside."""
    return with_defect_band(current_orders(orders), master, escalating_ids, start).select(
        "po_id", "loaded_at", "defect_lo", "defect_hi", "out_of_band"
    )


def defect_band_breaches(
    orders: DataFrame, master: DataFrame, escalating_ids=ESCALATING_IDS, start: str = BAND_START
) -> DataFrame:
    """Per supplier: delivered orders checked against the band, breaches and breach share."""
    # The band depends on supplier and order date, so equal rates of a supplier's day are counted first:
    # what meets the master are distinct (supplier, date, rate) rows, not every order of a large supplier.
    rates = current_orders(orders).groupBy(supplier_key("supplier_id").alias("supplier_id"), "po_date", "defect_rate")
    banded = with_defect_band(rates.agg(F.count(F.lit(1)).alias("_n")), master, escalating_ids, start)
    agg = banded.filter(F.col("out_of_band").isNotNull()).groupBy(F.col("_key").alias("supplier_id")).agg(
        F.sum("_n").alias("checked_orders"),
        F.sum(F.when(F.col("out_of_band"), F.col("_n")).otherwise(F.lit(0))).alias("breaches"),
    )
    return agg.select(
        "supplier_id",
        "checked_orders",
        F.col("breaches").cast("bigint"),
        ratio_half_even(F.col("breaches"), F.col("checked_orders"), 4).alias("breach_share"),
    )


_RISK_CTES = S.with_clause(S.CURRENT) + """
, j as (select o.*, m.supplier_id as key, m.base_on_time_rate::decimal(16,6) as r, m.base_defect_rate as b,
    m.is_underperformer as flagged, m.country_of_origin as country, s.delay_multiplier::decimal(16,6) as mult
  from current_orders o left join supplier_master m on m.supplier_id = upper(trim(o.supplier_id))
  left join seasonal_factors s on s.month = month(o.po_date)),
sc as (select *, case when key is not null and po_date is not null then 1 - least(1, r / mult) end as p_delay from j),
scored as (select *, p_delay + 0.4 * (1 - p_delay) as p_late,
   p_delay * ((case when flagged then 15 else 4 end) + (case when month(po_date) in (10, 11, 12) then 2.5 else 0 end)) as exp_days
  from sc)
"""

LATE_RISK_SQL = _RISK_CTES + """
select po_id, loaded_at, round_even(p_delay::double, 4) + 0.0 as p_delay, round_even(p_late::double, 4) + 0.0 as p_late,
  round_even(exp_days::double, 4) + 0.0 as expected_days_late from scored
"""

OPEN_ORDER_RISK_SQL = _RISK_CTES + """
select key as supplier_id, count(*)::bigint as open_orders, sum(p_late::double) as expected_late_orders,
  sum(exp_days::double) as expected_days_late
from scored where actual_delivery_date is null and key is not null and po_date is not null group by key
"""

LATE_RISK_CALIBRATION_SQL = _RISK_CTES + """
select strftime(po_date, '%Y-%m') as po_month, count(*)::bigint as scored_orders, avg(p_late::double) as mean_p_late,
  avg(case when actual_delivery_date > promised_delivery_date then 1.0 else 0.0 end)::double as observed_late_share
from scored where key is not null and po_date is not null and promised_delivery_date is not null
  and actual_delivery_date is not null group by 1
"""

def _band_sql(num: str, den: str, cap: str, floor: str | None = None) -> str:
    rounded = S.half_even_ratio(num, den, 4, 9)
    if floor:
        return f"greatest({rounded}, {floor})"
    return f"least({rounded}, {cap})"


DEFECT_BANDS_SQL = S.with_clause(S.CURRENT) + f"""
, j as (select o.*, m.supplier_id as key, cast(m.base_defect_rate as decimal(20,8)) as b, m.is_underperformer as flagged,
    date_diff('day', date '2023-01-01', o.po_date) as days,
    case when isnan(o.defect_rate) then null else o.defect_rate end as rate
  from current_orders o left join supplier_master m on m.supplier_id = upper(trim(o.supplier_id))),
bands as (select *,
   case when key is null or po_date is null then null
        when key = 'SUP-007' then {_band_sql('b * 0.9 * (135 + days)', '135', '0.35')}
        when flagged then {_band_sql('b * 1.5', '1', '0.30')} else {_band_sql('b * 0.8', '1', None, '0.001')} end as lo,
   case when key is null or po_date is null then null
        when key = 'SUP-007' then {_band_sql('b * 1.1 * (135 + days)', '135', '0.35')}
        when flagged then {_band_sql('b * 3.0', '1', '0.30')} else {_band_sql('b * 1.2', '1', None, '0.001')} end as hi
  from j)
select po_id, loaded_at, lo::double as defect_lo, hi::double as defect_hi,
  case when rate is null or lo is null or hi is null then null else rate < lo or rate > hi end as out_of_band
from bands
"""

_BANDS_WITH_KEY = DEFECT_BANDS_SQL.replace(
    "select po_id, loaded_at, lo::double as defect_lo", "select key, po_id, loaded_at, lo::double as defect_lo", 1
)

DEFECT_BAND_BREACHES_SQL = f"""
select key as supplier_id, count(*)::bigint as checked_orders, count(*) filter (where out_of_band)::bigint as breaches,
  {S.half_even_ratio('count(*) filter (where out_of_band)', 'count(*)', 4)} as breach_share
from ({_BANDS_WITH_KEY}) where out_of_band is not null group by key
"""

OPEN_EXPOSURE_BY_COUNTRY_SQL = _RISK_CTES + f"""
, v as (select country, cast(case when isnan(unit_cost) then null else unit_cost end as decimal(20,6)) * quantity as value, p_late
  from scored where actual_delivery_date is null and key is not null and po_date is not null)
select country as country_of_origin, count(*)::bigint as open_orders,
  {S.half_even_ratio('sum(value)', '1', 2, 2)} as open_value,
  round_even(sum(value * p_late)::double, 2) + 0.0 as expected_late_value
from v where value is not null group by country
"""


def age_bucket(days: Column) -> Column:
    """Age of an open order in days since it was placed, in 30-day buckets."""
    return (
        F.when(days <= 30, F.lit("0-30"))
        .when(days <= 60, F.lit("31-60"))
        .when(days <= 90, F.lit("61-90"))
        .otherwise(F.lit("91+"))
    )


def open_order_aging(orders: DataFrame, as_of: str = "2024-07-01") -> DataFrame:
    """Open orders per category and age bucket on ``as_of``: how many, how many past their promise, their value.

    Open orders are current orders without a delivery date, placed on or
    before ``as_of``; age = as_of - po_date in days.  Value is unit_cost x
    quantity, summed exactly and rounded half to even to 2 places (null
    values skipped, 0 when none)."""
    from procura.functions.keys import category_key

    day = F.lit(as_of).cast("date")
    cur = current_orders(orders).filter(
        F.col("actual_delivery_date").isNull() & F.col("po_date").isNotNull() & (F.col("po_date") <= day)
    )
    value = total_value_exact().cast("decimal(18,2)")
    rows = cur.select(
        category_key("category").alias("category"),
        age_bucket(F.datediff(day, F.col("po_date"))).alias("age_bucket"),
        (F.col("promised_delivery_date") < day).alias("_overdue"),
        value.alias("_value"),
    ).filter(F.col("category").isNotNull())
    return rows.groupBy("category", "age_bucket").agg(
        F.count(F.lit(1)).alias("open_orders"),
        F.count_if(F.coalesce(F.col("_overdue"), F.lit(False))).alias("overdue_orders"),
        (F.coalesce(F.sum("_value"), F.lit(0)).cast("double") + F.lit(0.0)).alias("open_value"),
    )


OPEN_ORDER_AGING_SQL = S.with_clause(S.CURRENT) + """
, o as (select lower(trim(regexp_replace(category, '[\\s\\xa0]+', ' ', 'g'))) as category,
   date_diff('day', po_date, date '2024-07-01') as age, promised_delivery_date < date '2024-07-01' as overdue,
   cast(cast(case when isnan(unit_cost) then null else unit_cost end as decimal(20,6)) * quantity as decimal(18,2)) as value
  from current_orders where actual_delivery_date is null and po_date is not null and po_date <= date '2024-07-01')
select category, case when age <= 30 then '0-30' when age <= 60 then '31-60' when age <= 90 then '61-90' else '91+' end
  as age_bucket, count(*)::bigint as open_orders, count(*) filter (where coalesce(overdue, false))::bigint as overdue_orders,
  cast(coalesce(sum(value), 0) as double) as open_value
from o where category is not null group by 1, 2
"""
