"""How the spend of each order month was restated as later rows, corrections and cancels became known."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.functions import sql_text as S
from procura.functions.dates import month_label
from procura.operators.enrich import total_value_exact


def _month_end(known: str, first: datetime.date) -> Column:
    """Number of the first month end, counted from ``first``, by which a moment has passed; earlier ones count for the first."""
    month = F.trunc(F.to_date(known), "month")
    number = (F.year(known) - first.year) * 12 + F.month(known) - first.month + (F.col(known) > month.cast("timestamp_ntz")).cast("int")
    return F.greatest(number, F.lit(0))


def spend_restatements(
    orders: DataFrame, updates: DataFrame, first: datetime.date = datetime.date(2023, 2, 1), last: datetime.date = datetime.date(2024, 10, 1)
) -> DataFrame:
    """Per month end from ``first`` to ``last`` and order month: orders and spend as known then, and the change since the month end before.

    An order's contribution is worked out only for the month ends at which something new was known about it.  It
    enters there and leaves again at the next such month end; running totals over the few pairs of months
    give the figures in between.  So the work grows with what has landed, not with the number of month ends."""
    ends = (last.year - first.year) * 12 + last.month - first.month
    in_time = lambda df, moment: df.withColumn("at", _month_end(moment, first)).filter(F.col("at") <= ends)
    latest = lambda value: F.max(F.when(F.col(value).isNotNull(), F.struct("updated_at", "update_id", F.col(value).alias("value")))).alias(value)
    changes = in_time(updates, "received_at").groupBy("po_id", "at").agg(
        latest("unit_cost"), latest("quantity"), F.max(F.when(F.col("update_type") == "cancel", F.col("updated_at"))).alias("cancelled")
    )
    landed = in_time(orders, "loaded_at").groupBy("po_id", "at").agg(F.max("loaded_at").alias("loaded_at"))
    # Two rows per order and month end at most.  Of two with one month end both know the same, and the latter goes on.
    known = Window.partitionBy("po_id").orderBy("at")
    so_far = lambda value, name: F.max(value).over(known.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias(name)
    current = landed.unionByName(changes, allowMissingColumns=True).select(
        "po_id", "at", F.lead("at").over(known).alias("until"), so_far("loaded_at", "loaded_at"),
        so_far("unit_cost", "new_cost"), so_far("quantity", "new_quantity"), so_far("cancelled", "cancelled"),
    ).filter("loaded_at is not null and (until is null or until > at)")
    rows = orders.distinct().select("po_id", "po_date", "unit_cost", "quantity", "loaded_at")
    newer = lambda change, old: F.when(F.col(f"{change}.updated_at") > F.col("loaded_at"), F.col(f"{change}.value")).otherwise(F.col(old)).alias(old)
    states = (
        current.repartition("po_id", "loaded_at").join(rows, ["po_id", "loaded_at"])
        .filter(F.col("po_date").isNotNull() & ~F.coalesce(F.col("cancelled") > F.col("loaded_at"), F.lit(False)))
        .select("at", "until", month_label("po_date").alias("po_month"), newer("new_cost", "unit_cost"), newer("new_quantity", "quantity"))
        .groupBy("po_month", "at", "until").agg(F.count("*").alias("orders"), F.coalesce(F.sum(total_value_exact()), F.lit(0)).alias("spend"))
    )
    # From here on there are only pairs and triples of months.
    spans = states.select("po_month", "orders", "spend", F.explode(F.sequence("at", F.coalesce(F.col("until") - 1, F.lit(ends)))).alias("at"))
    totals = spans.groupBy("po_month", "at").agg(F.sum("orders").alias("orders"), F.sum("spend").alias("spend"))
    before = Window.partitionBy("po_month").orderBy("at")
    previous = F.when(F.lag("at").over(before) == F.col("at") - 1, F.lag("spend").over(before)).otherwise(F.lit(0))
    return totals.withColumn("change", F.col("spend") - previous).select(
        F.add_months(F.lit(first), F.col("at")).cast("timestamp_ntz").alias("known_at"), "po_month",
        F.col("orders").alias("order_count"), F.col("spend").cast("double").alias("total_spend"), F.col("change").cast("double").alias("spend_change"),
    )


SPEND_RESTATEMENTS_SQL = f"""
with k as (select unnest(generate_series(timestamp '2023-02-01', timestamp '2024-10-01', interval 1 month)) as known_at),
o as (select distinct * from purchase_orders), u as (select distinct * from po_updates),
c as (select known_at, o.* from k join o on loaded_at <= known_at qualify loaded_at = max(loaded_at) over (partition by known_at, po_id)),
n as (select *, row_number() over () as row from c),
f as (select row, bool_or(update_type = 'cancel') as gone,
  arg_max(u.unit_cost, (updated_at, update_id)) filter (where u.unit_cost is not null) as cost,
  arg_max(u.quantity, (updated_at, update_id)) filter (where u.quantity is not null) as units
  from n join u on n.po_id = u.po_id and received_at <= known_at and updated_at > loaded_at group by row),
v as (select known_at, strftime(po_date, '%Y-%m') as po_month, coalesce(f.cost, n.unit_cost) as price, coalesce(f.units, n.quantity) as units
  from n left join f using (row) where po_date is not null and not coalesce(gone, false)),
t as (select known_at, po_month, count(*) as orders, coalesce(sum(cast(cast({S.nan_null('price')} as decimal(24,6)) * units as decimal(28,2))), 0) as spend
  from v group by known_at, po_month)
select t.known_at, t.po_month, t.orders, t.spend::double, (t.spend - coalesce(p.spend, 0))::double
from t left join t p on p.po_month = t.po_month and p.known_at = t.known_at - interval 1 month
"""
