"""How long deliveries take, counting orders that are still open."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.functions import sql_text as S
from procura.functions.keys import supplier_key
from procura.operators.current import current_orders


def delivery_time_survival(orders: DataFrame, as_of: datetime.date = datetime.date(2024, 7, 1)) -> DataFrame:
    """Per supplier and days since ordering, the share of orders still undelivered (the Kaplan-Meier estimate).

    An order still open on ``as_of`` counts as undelivered for as long as it has been watched and then leaves the
    orders at risk.  Orders are counted per supplier and day before the windows, which so hold one row per duration."""
    until = F.coalesce("actual_delivery_date", F.lit(as_of))
    watched = current_orders(orders).select(
        supplier_key("supplier_id").alias("supplier_id"), F.datediff(until, "po_date").alias("days"), F.col("actual_delivery_date").isNotNull().alias("done")
    ).filter("supplier_id is not null and days >= 0")
    counts = watched.groupBy("supplier_id", "days").agg(F.count("*").alias("ended"), F.count_if("done").alias("delivered"))
    supplier = Window.partitionBy("supplier_id")
    at_risk = F.sum("ended").over(supplier.orderBy(F.desc("days")))
    steps = counts.withColumn("at_risk", at_risk).filter("delivered > 0")
    share = F.product(1 - F.col("delivered") / F.col("at_risk")).over(supplier.orderBy("days"))
    return steps.select("supplier_id", "days", "at_risk", "delivered", share.alias("share_undelivered"))


DELIVERY_TIME_SURVIVAL_SQL = S.with_clause(S.CURRENT) + """
, w as (select upper(trim(supplier_id)) as s, coalesce(actual_delivery_date, date '2024-07-01') - po_date as days,
  actual_delivery_date is not null as done from current_orders where supplier_id is not null and po_date is not null),
c as (select s, days, count(*) as ended, count(*) filter (where done) as delivered from w where days >= 0 group by s, days),
r as (select *, sum(ended) over (partition by s order by days desc) as at_risk from c)
select s, days::int, at_risk::bigint, delivered, product(1 - delivered / at_risk) over (partition by s order by days) from r where delivered > 0
"""
