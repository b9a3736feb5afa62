"""Hand-made orders with known answers, including the awkward cases.

The suppliers, orders and dates below are made up for the tests.  SUP-002
has no orders and SUP-099 is missing from the master.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from procura.operators import enrich, joins, profile, risk, rollups
from procura.sources import schemas
from tests.conftest import assert_same_rows

D = dt.date.fromisoformat
LOADED = dt.datetime(2024, 7, 1)

MASTER = [
    ("SUP-001", "Supplier SUP-001", "Packaging", "Mexico", 0.98, 0.0100, False),
    ("SUP-002", "Supplier SUP-002", "Raw Materials", "India", 0.90, 0.0300, False),
    ("SUP-007", "Supplier SUP-007", "Electronics", "Japan", 0.60, 0.0200, True),
]

ORDERS = [
    ("PO-00001", "SUP-001", "Packaging", "Mexico", "2023-01-05", "2023-01-15", "2023-01-13", 10.12, 1000, 0.0100),
    ("PO-00002", "SUP-001", "Packaging", "Mexico", "2023-01-31", "2023-02-10", "2023-02-10", 10.13, 500, 0.0120),
    ("PO-00003", "SUP-007", "Electronics", "Japan", "2023-01-10", "2023-02-10", "2023-02-11", 100.00, 10, 0.0200),
    ("PO-00004", "SUP-007", "Electronics", "Japan", "2023-11-01", "2023-12-01", "2023-12-21", 200.00, 20, 0.0600),
    ("PO-00005", "SUP-007", "Electronics", "Japan", "2023-11-02", "2023-12-28", "2024-01-04", 300.00, 30, 0.0700),
    ("PO-00006", "SUP-007", "Electronics", "Japan", "2024-02-01", "2024-03-01", "2024-02-28", 400.00, 40, 0.0800),
    ("PO-00007", "SUP-099", "Raw Materials", "Brazil", "2024-06-29", "2024-07-20", "2024-07-23", 5.55, 100, 0.0300),
]

# Seasonal delay multipliers by month, peak October to December.
SEASONS = [
    (1, 1.0, False), (2, 1.0, False), (3, 1.1, False), (4, 0.95, False), (5, 0.95, False), (6, 1.0, False),
    (7, 1.05, False), (8, 1.1, False), (9, 1.2, False), (10, 1.3, True), (11, 1.5, True), (12, 1.4, True),
]


def _order_rows(rows, loaded=LOADED):
    out = []
    for r in rows:
        po, sup, cat, country, a, b, c, cost, qty, defect = r
        out.append((po, sup, cat, country, a and D(a), b and D(b), c and D(c), cost, qty, defect, loaded))
    return out


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame(_order_rows(ORDERS), schemas.PURCHASE_ORDERS)


@pytest.fixture(scope="module")
def master(spark):
    return spark.createDataFrame(MASTER, schemas.SUPPLIER_MASTER)


@pytest.fixture(scope="module")
def seasons(spark):
    return spark.createDataFrame(SEASONS, schemas.SEASONAL_FACTORS)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_enrich(orders):
    got = enrich.enrich_orders(orders).orderBy("po_id").collect()
    assert [r["total_value"] for r in got] == [10120, 5065, 1000, 4000, 9000, 16000, 555]
    assert [r["days_late"] for r in got] == [-2, 0, 1, 20, 7, -2, 3]
    assert [r["on_time_flag"] for r in got] == [1, 1, 0, 0, 0, 1, 0]


def test_scorecard_rounds_half_to_even_and_keeps_unknown_supplier(orders, master):
    got = rollups.supplier_scorecard(orders, master)
    assert_same_rows(rows(got), [
        ("SUP-001", 2, 2, -1.0, 0.011, 15185.0, 10.12, 1.0, "Supplier SUP-001", "Packaging", "Mexico", False),
        ("SUP-007", 4, 1, 6.5, 0.0575, 30000.0, 250.0, 0.25, "Supplier SUP-007", "Electronics", "Japan", True),
        ("SUP-099", 1, 0, 3.0, 0.03, 555.0, 5.55, 0.0, None, None, None, None),
    ])


def test_monthly_trends(orders):
    assert_same_rows(rows(rollups.monthly_trends(orders)), [
        ("2023-01", "electronics", 1, 0.0, 1.0, 0.02, 1000.0),
        ("2023-01", "packaging", 2, 1.0, -1.0, 0.011, 15185.0),
        ("2023-11", "electronics", 2, 0.0, 13.5, 0.065, 13000.0),
        ("2024-02", "electronics", 1, 1.0, -2.0, 0.08, 16000.0),
        ("2024-06", "raw materials", 1, 0.0, 3.0, 0.03, 555.0),
    ])


def test_profile_and_overall(orders):
    assert rows(profile.order_profile(orders)) == [(7, 3, D("2023-01-05"), D("2024-06-29"))]
    late, defect = rows(profile.overall_kpis(orders))[0]
    assert math.isclose(late, 4 / 7) and math.isclose(defect, 0.282 / 7)


def test_risk_and_bands(orders, master, seasons):
    known = orders.filter(F.col("po_id") != "PO-00007")
    lr = {r["po_id"]: r for r in risk.late_risk(known, master, seasons).collect()}
    bands = {r["po_id"]: r for r in risk.defect_bands(known, master).collect()}
    want = {
        "PO-00002": (0.02, 0.412, 0.08, 0.008, 0.012, False),
        "PO-00003": (0.4, 0.64, 6.0, 0.0192, 0.0235, False),
        "PO-00004": (0.6, 0.76, 10.5, 0.0585, 0.0715, False),
    }
    for po, (pd_, pl, ed, lo, hi, oob) in want.items():
        assert (lr[po]["p_delay"], lr[po]["p_late"], lr[po]["expected_days_late"]) == (pd_, pl, ed)
        assert (bands[po]["defect_lo"], bands[po]["defect_hi"], bands[po]["out_of_band"]) == (lo, hi, oob)


def test_strict_attach_fails_on_unknown_supplier(orders, master):
    with pytest.raises(joins.UnknownSupplier):
        joins.attach_supplier(orders, master, strict=True)


def _one_change(spark, po, **changes):
    out = []
    for r in _order_rows(ORDERS):
        r = list(r)
        if r[0] == po:
            for k, v in changes.items():
                r[schemas.PURCHASE_ORDERS.fieldNames().index(k)] = v
        out.append(tuple(r))
    return spark.createDataFrame(out, schemas.PURCHASE_ORDERS)


def test_null_supplier_is_dropped_from_kpis_but_counted_in_profile(spark):
    df = _one_change(spark, "PO-00001", supplier_id=None)
    kpis = {r["supplier_id"]: r["total_orders"] for r in rollups.supplier_kpis(df).collect()}
    assert kpis["SUP-001"] == 1 and None not in kpis
    assert rows(profile.order_profile(df))[0][:2] == (7, 3)


def test_schedule_dates_floor_and_nulls(spark):
    df = spark.createDataFrame(_order_rows([
        ("PO-1", "SUP-001", "Packaging", "Mexico", "2023-01-01", "2023-01-08", "2022-12-29", 1.0, 1, 0.01),
        ("PO-2", "SUP-001", "Packaging", "Mexico", "2023-01-01", "2023-01-08", None, 1.0, 1, None),
    ]), schemas.PURCHASE_ORDERS)
    got = {r["po_id"]: r for r in enrich.schedule_dates(df).collect()}
    assert got["PO-1"]["lead_days"] == 7 and got["PO-1"]["delay_days"] == -10
    assert got["PO-1"]["actual"] == D("2023-01-02")
    assert got["PO-2"]["actual"] is None and got["PO-2"]["delay_days"] is None


def test_format_keys(spark):
    # Made-up raw ids in assorted spellings.
    df = spark.createDataFrame([(" sup-7 ",), ("SUP-1000",), ("SUP-001",), ("VEN-1",), (None,)], "supplier_id string")
    got = rows(joins.format_keys(df))
    assert got == [
        (" sup-7 ", 7, "SUP-007", "Supplier SUP-007"),
        ("SUP-1000", 1000, "SUP-1000", "Supplier SUP-1000"),
        ("SUP-001", 1, "SUP-001", "Supplier SUP-001"),
        ("VEN-1", None, None, None),
        (None, None, None, None),
    ]


def test_current_orders_keep_latest_versions_and_drop_copies(spark):
    later = dt.datetime(2024, 7, 2)
    base = _order_rows(ORDERS)
    corrected = list(base[0])
    corrected[7] = 11.0
    corrected[10] = later
    df = spark.createDataFrame(base + [base[1], tuple(corrected)], schemas.PURCHASE_ORDERS)
    from procura.operators.current import current_orders

    cur = current_orders(df)
    got = {r["po_id"]: r for r in cur.collect()}
    assert cur.count() == 7
    assert got["PO-00001"]["unit_cost"] == 11.0
    assert current_orders(cur).count() == 7


def test_defect_cost_by_supplier(spark, orders):
    got = {r[0]: r[1:] for r in rows(rollups.defect_cost_by_supplier(orders))}
    assert got == {
        "SUP-001": (2, 16.0, 161.98, 0.0107),
        "SUP-007": (4, 6.7, 2170.0, 0.0723),
        "SUP-099": (1, 3.0, 16.65, 0.03),
    }
    # A rate outside [0, 1] breaks a quality rule and is not priced.
    bad = _one_change(spark, "PO-00001", defect_rate=-0.5)
    got = {r[0]: r[1:] for r in rows(rollups.defect_cost_by_supplier(bad))}
    assert got["SUP-001"] == (1, 6.0, 60.78, 0.012)
