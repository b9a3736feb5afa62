"""Change points of lateness against trying every way to cut a history."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np

from procura.operators.lateness import _starts, lateness_change_points, period_starts
from procura.plans import jobs
from tests.conftest import duckdb_rows, tables_dir

CURRENT_DAYS_SQL = """
with latest as (select po_id, max(loaded_at) as loaded_at from purchase_orders group by po_id),
c as (select distinct o.* from purchase_orders o join latest l on o.po_id = l.po_id and o.loaded_at = l.loaded_at)
select upper(trim(supplier_id)), po_date, actual_delivery_date - promised_delivery_date from c
where supplier_id is not null and promised_delivery_date is not null and actual_delivery_date >= po_date
"""


def cheapest(days):
    """First places of the periods of ``days``, a list of lists of days late, by comparing all possible cuts."""
    every = [x for day in days for x in day]
    mean = sum(every) / len(every)
    cut = 3 * sum((x - mean) ** 2 for x in every) / len(every) * math.log(len(every))
    found = []
    for n in range(len(days)):
        for cuts in combinations(range(1, len(days)), n):
            cost = n * cut
            for a, b in zip((0, *cuts), (*cuts, len(days))):
                own = [x for day in days[a:b] for x in day]
                cost += sum((x - sum(own) / len(own)) ** 2 for x in own)
            found.append((round(cost, 6), n, cuts))
    return [0, *min(found)[2]]


def test_periods_cost_least():
    rng, cut = random.Random(4), 0
    for _ in range(150):
        level = rng.choice([0, 3, 30])
        days = [[rng.randint(0, 2) + (level if i > 4 else 0) for _ in range(rng.randint(1, 4))] for i in range(rng.randint(1, 9))]
        starts = period_starts([len(d) for d in days], [sum(d) for d in days], [sum(x * x for x in d) for d in days])
        assert starts == cheapest(days)
        cut += len(starts) > 1
    assert cut > 10


def test_many_histories_are_cut_together_as_each_alone(monkeypatch):
    monkeypatch.setattr("procura.operators.lateness.DAYS_AT_ONCE", 200)
    rng = np.random.default_rng(7)
    days = rng.integers(1, 60, 90)
    orders = rng.integers(1, 4, days.sum())
    late = orders * np.where(np.arange(len(orders)) // 25 % 2, 9, 1)
    squares = late * late // orders + rng.integers(0, 3, len(orders))
    ends, starts = np.cumsum(days).tolist(), _starts(days, orders, late, squares)
    for a, b in zip([0, *ends], ends):
        assert np.flatnonzero(starts[a:b]).tolist() == period_starts(orders[a:b], late[a:b], squares[a:b])
    assert starts.sum() > len(days)


def test_periods_of_the_order_table(spark):
    for scale in ("sf0.01", "odd"):
        history, found = {}, {}
        for supplier, date, late in duckdb_rows(CURRENT_DAYS_SQL, tables_dir(scale)):
            history.setdefault(supplier, []).append((date, late))
        for r in jobs.lateness_change_points_job(spark, tables_dir(scale)).collect():
            found.setdefault(r["supplier_id"], []).append(r)
        assert set(found) == set(history)
        for supplier, periods in found.items():
            assert sum(r["order_count"] for r in periods) == len(history[supplier])
            for r in periods:
                own = [late for date, late in history[supplier] if r["first_po_date"] <= date <= r["last_po_date"]]
                assert len(own) == r["order_count"] and abs(sum(own) / len(own) - r["avg_days_late"]) < 1e-9


def test_no_delivered_orders(spark):
    orders = jobs.load_purchase_orders_job(spark, tables_dir("sf0.01"))
    assert lateness_change_points(orders.where("actual_delivery_date is null")).count() == 0
