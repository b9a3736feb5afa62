"""Current orders: the latest landed version of every purchase order.

An order can land several times: exact re-sends, and later corrected
versions with a newer ``loaded_at``.  The current version of an order is
every distinct row carrying that order's latest ``loaded_at``.

Plan: exact copies are removed first with a hash aggregate, whose map-side
partial step collapses copies before the shuffle, so a hot group of copies
never reaches one task whole.  The latest ``loaded_at`` per ``po_id`` is a
second, narrow aggregate (two columns), and the join on
``(po_id, loaded_at)`` spreads even a hot ``po_id`` over its versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.sources.schemas import ORDER_COLUMNS


def latest_load(orders: DataFrame) -> DataFrame:
    """(po_id, loaded_at) of the latest landing of each order."""
    return orders.groupBy("po_id").agg(F.max("loaded_at").alias("loaded_at"))


def current_orders(orders: DataFrame) -> DataFrame:
    """Per po_id, the distinct rows whose loaded_at is that order's latest."""
    columns = orders.columns
    distinct_rows = orders.dropDuplicates()
    return distinct_rows.join(latest_load(orders), ["po_id", "loaded_at"], "inner").select(*columns)


def order_columns(df: DataFrame) -> DataFrame:
    """The ten order columns, in published order."""
    return df.select(*ORDER_COLUMNS)


CURRENT_ORDERS_SQL = """
with distinct_rows as (select distinct * from purchase_orders),
latest as (select po_id, max(loaded_at) as loaded_at from purchase_orders group by po_id)
select d.* from distinct_rows d join latest l on d.po_id = l.po_id and d.loaded_at = l.loaded_at
"""
