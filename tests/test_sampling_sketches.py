"""Sampling and sketch queries: SQL agreement where the result is exact, error bounds where it is not."""

from __future__ import annotations

import math

import duckdb
import pytest

from procura.operators import sampling, sketches
from procura.operators.current import CURRENT_ORDERS_SQL
from procura.plans import jobs
from tests.conftest import assert_same_rows, duckdb_rows, tables_dir

EXACT = [
    (jobs.sample_exact_job, sampling.SAMPLE_EXACT_SQL),
    (jobs.assign_weighted_job, sampling.ASSIGN_WEIGHTED_SQL),
    (jobs.fill_in_range_job, sampling.FILL_IN_RANGE_SQL),
    (jobs.assign_skewed_keys_job, sampling.ASSIGN_SKEWED_KEYS_SQL),
    (jobs.heavy_hitter_suppliers_job, sketches.HEAVY_HITTER_SUPPLIERS_SQL),
    (jobs.sampled_on_time_estimate_job, sketches.SAMPLED_ON_TIME_ESTIMATE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", EXACT, ids=[c[0].__name__ for c in EXACT])
def test_exact_queries_match_sql(spark, scale, job, sql):
    folder = tables_dir(scale)
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert_same_rows(got, duckdb_rows(sql, folder))


def _current(folder):
    con = duckdb.connect()
    con.execute(f"create view purchase_orders as select * from read_parquet('{folder}/purchase_orders.parquet')")
    con.execute(f"create table cur as {CURRENT_ORDERS_SQL}")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, scale):
    folder = tables_dir(scale)
    got = dict(jobs.approx_distinct_suppliers_per_month_job(spark, folder).collect())
    con = _current(folder)
    exact = dict(con.execute(
        "select strftime(po_date, '%Y-%m'), count(distinct upper(trim(supplier_id))) from cur "
        "where po_date is not null and upper(trim(supplier_id)) is not null group by 1").fetchall())
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates_of_any_span_within_five_percent(spark, scale):
    folder = tables_dir(scale)
    got = {(r[0], r[1]): r[2] for r in jobs.distinct_suppliers_any_period_job(spark, folder).collect()}
    months = {}
    for month, key in _current(folder).execute(
        "select distinct strftime(po_date, '%Y-%m'), upper(trim(supplier_id)) from cur where po_date is not null and supplier_id is not null").fetchall():
        months.setdefault(month, set()).add(key)
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for (first, last), estimate in got.items():
        exact = len(set().union(*(keys for month, keys in months.items() if first <= month <= last)))
        assert abs(estimate - exact) <= 0.05 * exact


def _rank_ok(values, q, v):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_days_late_quantiles_within_rank_error(spark, scale):
    folder = tables_dir(scale)
    con = _current(folder)
    rows = con.execute(
        "select upper(trim(supplier_id)), list(date_diff('day', promised_delivery_date, actual_delivery_date)) from cur "
        "where upper(trim(supplier_id)) is not null and actual_delivery_date is not null "
        "and promised_delivery_date is not null group by 1").fetchall()
    values = dict(rows)
    got = jobs.days_late_quantiles_job(spark, folder).collect()
    assert {r["supplier_id"] for r in got} == set(values)
    for r in got:
        vs = values[r["supplier_id"]]
        assert r["n"] == len(vs)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(vs, q, r[col])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unit_cost_quantiles_within_rank_error(spark, scale):
    folder = tables_dir(scale)
    con = _current(folder)
    rows = con.execute(
        "select lower(trim(regexp_replace(category, '[\\s\\xa0]+', ' ', 'g'))), list(unit_cost) from cur "
        "where category is not null and unit_cost is not null and not isnan(unit_cost) group by 1").fetchall()
    values = dict(rows)
    got = jobs.unit_cost_quantiles_job(spark, folder).collect()
    assert {r["category"] for r in got} == set(values)
    for r in got:
        vs = values[r["category"]]
        assert r["n"] == len(vs)
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            assert _rank_ok(vs, q, r[col])


def test_dirichlet_assignment_covers_every_order_once(spark):
    folder = tables_dir("sf0.01")
    got = jobs.dirichlet_supplier_weights_job(spark, folder)
    rows = got.collect()
    con = _current(folder)
    n_orders = con.execute("select count(distinct po_id) from cur").fetchall()[0][0]
    assert len(rows) == n_orders == len({r["po_id"] for r in rows})
    weights = {r["sim_supplier_id"]: r["supplier_weight"] for r in rows}
    assert all(0 < w < 1 for w in weights.values())


def test_dirichlet_weights_have_the_right_moments(spark):
    folder = tables_dir("sf0.1")
    master = jobs._master(spark, folder)
    w = sampling.dirichlet_weights(master, 0.8).collect()
    k = len(w)
    vals = [r["weight"] for r in w]
    assert abs(sum(vals) - 1.0) < 1e-9
    # Dirichlet(alpha) marginals: mean 1/k, variance (k-1) / (k^2 (k alpha + 1)).
    mean = sum(vals) / k
    var = sum((v - mean) ** 2 for v in vals) / k
    expected = (k - 1) / (k * k * (k * 0.8 + 1))
    assert abs(var / expected - 1) < 0.1
