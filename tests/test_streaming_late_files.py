"""Order files that land late, again or corrected while orders are ingested, checked and summed by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from procura.operators.changes import published, upsert_order_updates
from procura.operators.rollups import monthly_trends, supplier_kpis
from procura.plans import incremental
from procura.session import new_run_dir
from procura.sources.schemas import PO_UPDATES, PURCHASE_ORDERS, SUPPLIER_KPIS
from procura.streaming import ingest, quality_monitor, trends, upserts
from procura.streaming.common import read_loaded_orders
from tests.conftest import assert_same_rows


def test_late_files_are_kept_and_resent_rows_dropped(spark):
    run = new_run_dir(spark, "late")
    order = lambda i, day: (f"PO-{i:05d}", "SUP-001", "Packaging", "Peru", dt.date(2024, 1, 1), dt.date(2024, 1, 9), dt.date(2024, 1, 8),
                            -1.0, 5, 0.01, dt.datetime(2024, 1, day))
    names = ["po_id", "supplier_id", "category", "country_of_origin", "po_date", "promised_delivery_date", "actual_delivery_date", "unit_cost", "quantity", "defect_rate", "loaded_at"]
    assert PURCHASE_ORDERS.fieldNames() == names
    for rows in ([order(1, 20)], [order(2, 10), order(3, 21), order(1, 20)], [order(2, 10), order(2, 10)]):
        spark.createDataFrame(rows, PURCHASE_ORDERS).coalesce(1).write.mode("append").parquet(f"{run}/landing")
        ingest.ingest_orders(spark, f"{run}/landing", f"{run}/table", f"{run}/ingest")
        quality_monitor.monitor_quality(spark, f"{run}/landing", f"{run}/quality", f"{run}/monitor")
    assert sorted(r["po_id"] for r in ingest.read_ingested(spark, f"{run}/table").collect()) == ["PO-00001", "PO-00002", "PO-00003"]
    assert {r["rule"]: r["violations"] for r in quality_monitor.violation_totals(spark, f"{run}/quality").collect()}["unit_cost"] == 3


def _order(i, month, day, supplier="SUP-001", quantity=5):
    start = dt.date(2024, month, 1)
    return (f"PO-{i:05d}", supplier, "Packaging", "Peru", start, start, start, 2.0, quantity, 0.01, dt.datetime(2024, month, day))


def test_a_corrected_order_counts_once_in_its_closed_month(spark):
    run = new_run_dir(spark, "trends")
    files = [[_order(1, 1, 2), _order(2, 1, 3)], [_order(1, 1, 9, quantity=7), _order(3, 2, 2)], [_order(4, 5, 2)]]
    for rows in files:
        spark.createDataFrame(rows, PURCHASE_ORDERS).coalesce(1).write.mode("append").parquet(f"{run}/landing")
        trends.stream_monthly_trends(spark, f"{run}/landing", f"{run}/table", f"{run}/checkpoint")
    got = trends.read_closed_months(spark, f"{run}/table").collect()
    want = monthly_trends(spark.createDataFrame(sum(files, []), PURCHASE_ORDERS)).filter("po_month < '2024-03'").collect()
    assert {r["po_month"]: r["order_count"] for r in got} == {"2024-01": 2, "2024-02": 1}
    assert_same_rows(got, want)


def test_closing_a_month_skips_rows_that_landed_before_it(spark):
    run = new_run_dir(spark, "trends")
    moved = list(_order(2, 3, 9))
    moved[10] = dt.datetime(2024, 4, 2)  # a later version of an order of February, now of March
    files = [[_order(1, 1, 2)], [_order(2, 2, 2), _order(3, 2, 3)], [_order(4, 3, 5)], [tuple(moved)], [_order(5, 6, 2)]]
    for rows in files:
        spark.createDataFrame(rows, PURCHASE_ORDERS).coalesce(1).write.mode("append").parquet(f"{run}/landing")
        trends.stream_monthly_trends(spark, f"{run}/landing", f"{run}/table", f"{run}/checkpoint", allowed_lateness=31)
    got = {r["po_month"]: r["order_count"] for r in trends.read_closed_months(spark, f"{run}/table").collect()}
    assert got == {"2024-01": 1, "2024-02": 1, "2024-03": 2}
    recent = read_loaded_orders(spark, f"{run}/table/rows", dt.datetime(2024, 3, 1))
    assert {r["po_id"] for r in recent.collect()} == {"PO-00002", "PO-00004", "PO-00005"}
    assert "GreaterThanOrEqual(loaded_on,2024-03-01)" in recent._jdf.queryExecution().executedPlan().toString()


def test_an_order_date_in_the_future_closes_no_month(spark):
    run = new_run_dir(spark, "trends")
    mistyped = list(_order(2, 1, 3))
    mistyped[4] = dt.date(2042, 1, 1)
    for rows in ([_order(1, 1, 2), tuple(mistyped)], [_order(3, 1, 9)], [_order(4, 5, 2)]):
        spark.createDataFrame(rows, PURCHASE_ORDERS).coalesce(1).write.mode("append").parquet(f"{run}/landing")
        trends.stream_monthly_trends(spark, f"{run}/landing", f"{run}/table", f"{run}/checkpoint")
    assert [(r["po_month"], r["order_count"]) for r in trends.read_closed_months(spark, f"{run}/table").collect()] == [("2024-01", 2)]


def test_each_batch_corrects_the_scorecard(spark):
    run = new_run_dir(spark, "scorecard")
    master = spark.createDataFrame(
        [("SUP-001", "A", "Packaging", "Peru", False)],
        "supplier_id string, supplier_name string, category string, country_of_origin string, is_underperformer boolean",
    )
    same_time = _order(2, 1, 3, quantity=9)
    files = [
        [_order(1, 1, 2), _order(2, 1, 3), _order(2, 1, 3)],
        [_order(1, 1, 9, "SUP-002"), _order(2, 1, 3), same_time],
        [_order(1, 1, 5, "SUP-003"), same_time],
    ]
    for n, rows in enumerate(files):
        batch = spark.createDataFrame(rows, PURCHASE_ORDERS)
        for _ in range(2):
            incremental.refresh(spark, run, batch, n, master)
        want = supplier_kpis(spark.createDataFrame(sum(files[: n + 1], []), PURCHASE_ORDERS)).collect()
        got = incremental.latest_scorecard(spark, run).select(*SUPPLIER_KPIS.fieldNames()).collect()
        assert_same_rows(got, want)


def test_a_batch_brings_the_versions_of_an_order_together_once(spark):
    versions = lambda *rows: incremental.order_versions(spark.createDataFrame(rows, PURCHASE_ORDERS))
    known = versions(_order(1, 1, 2), _order(2, 1, 3)).withColumn("is_new", F.lit(False))
    new = versions(_order(1, 1, 9, "SUP-002"), _order(2, 1, 3), _order(3, 1, 3), _order(3, 1, 3)).withColumn("is_new", F.lit(True))
    delta = incremental._delta(known.unionByName(new))
    plan = delta._jdf.queryExecution().optimizedPlan().toString()
    assert "Join " not in plan and plan.count("RepartitionByExpression") == 1
    assert {r["supplier_key"]: r["n_orders"] for r in delta.collect()} == {"SUP-001": 0, "SUP-002": 1}


def test_order_changes_are_appended_and_survive_compaction(spark):
    run = new_run_dir(spark, "upserts")
    orders = spark.createDataFrame([_order(i, 1, 2) for i in range(1, 5)], PURCHASE_ORDERS)

    def change(i, day, po, kind="correction", quantity=None):
        at = dt.datetime(2024, 1, day)
        values = {"update_id": i, "po_id": f"PO-{po:05d}", "update_type": kind, "updated_at": at, "received_at": at, "quantity": quantity}
        return tuple(values.get(c) for c in PO_UPDATES.fieldNames())

    files = [[change(2, 9, 1, quantity=8), change(3, 9, 2, "cancel")], [change(1, 5, 1, quantity=6), change(4, 7, 3, quantity=1)]]
    for rows in files:
        spark.createDataFrame(rows, PO_UPDATES).coalesce(1).write.mode("append").parquet(f"{run}/landing")
        upserts.stream_order_upserts(spark, orders, f"{run}/landing", f"{run}/store", f"{run}/checkpoint")
        if rows is files[0]:
            upserts.compact_orders(spark, f"{run}/store")
    want = published(upsert_order_updates(orders, spark.createDataFrame(sum(files, []), PO_UPDATES))).collect()
    assert_same_rows(upserts.merged_orders(spark, f"{run}/store").collect(), want)
    upserts.compact_orders(spark, f"{run}/store")
    assert_same_rows(upserts.merged_orders(spark, f"{run}/store").collect(), want)
    assert {r["po_id"]: r["quantity"] for r in want} == {"PO-00001": 8, "PO-00003": 1, "PO-00004": 5}
