"""Reports over all orders and their bills join the order rows no more often than needed."""

from __future__ import annotations

import datetime as dt

from procura.operators.billing import payment_allocation
from procura.operators.restatements import spend_restatements
from procura.sources.schemas import INVOICES, PO_UPDATES, PURCHASE_ORDERS

DAY = dt.date(2023, 3, 1)


def _orders(spark):
    order = lambda po, month: (po, "SUP-001", "MRO Supplies", "Peru", DAY, DAY, DAY, 2.0, 5, 0.0, dt.datetime(2023, month, 2))
    return spark.createDataFrame([order("PO-1", 3), order("PO-1", 5), order("PO-2", 4)], PURCHASE_ORDERS)


def _joins(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("Join ")


def test_restated_spend_joins_the_order_rows_once(spark):
    found = spend_restatements(_orders(spark), spark.createDataFrame([], PO_UPDATES))
    assert _joins(found) == 1
    spend = {r["known_at"].month: (r["order_count"], r["total_spend"]) for r in found.collect() if r["known_at"].year == 2023}
    assert spend == {4: (1, 10.0), **{m: (2, 20.0) for m in range(5, 13)}}


def test_each_side_of_a_payment_allocation_is_joined_with_the_totals_once(spark):
    found = payment_allocation(_orders(spark), spark.createDataFrame([], INVOICES))
    assert _joins(found) == 3
    assert sorted(map(tuple, found.collect())) == [("SUP-001", None, "PO-1", 10.0), ("SUP-001", None, "PO-2", 10.0)]
