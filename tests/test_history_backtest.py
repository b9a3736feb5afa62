"""Order history against the point-in-time order table, and the backtest against pairwise ranking."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from procura.operators.changes import orders_as_of
from procura.plans import jobs
from procura.sources.schemas import ORDER_COLUMNS
from procura.sources.tables import load
from tests.conftest import assert_same_rows, tables_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rows_valid_at_a_moment_are_the_orders_known_then(spark, scale):
    folder = tables_dir(scale)
    orders, updates = load(spark, folder, "purchase_orders"), load(spark, folder, "po_updates")
    history = jobs.order_history_job(spark, folder).persist()
    moments = updates.agg(F.percentile_approx(F.col("received_at").cast("timestamp"), F.lit([0.1, 0.6])).alias("t")).select(
        F.transform("t", lambda t: t.cast("string"))
    ).first()[0]
    for at in ["2023-06-01 00:00:00", "2030-01-01 00:00:00", *moments]:
        t = F.lit(at).cast("timestamp_ntz")
        valid = history.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
        assert_same_rows(valid.select(*ORDER_COLUMNS).collect(), orders_as_of(orders, updates, at).select(*ORDER_COLUMNS).collect())
    assert history.filter("valid_to <= valid_from").count() == 0
    history.unpersist()


def test_backtest_equals_pairwise_ranking(spark):
    folder = tables_dir("sf0.001")
    got = {r["model"]: r for r in jobs.late_delivery_backtest_job(spark, folder).collect()}
    risks = {(r["po_id"], r["loaded_at"]): r["p_late"] for r in jobs.late_risk_job(spark, folder).collect()}
    rules = {r[0] for r in load(spark, folder, "category_rules").select(F.lower("category")).collect()}
    pairs = [
        (risks[r["po_id"], r["loaded_at"]], r["actual_delivery_date"] > r["promised_delivery_date"])
        for r in jobs.current_orders_job(spark, folder).dropna(subset=["po_date", "promised_delivery_date", "actual_delivery_date"])
        .filter("po_date >= '2024-01-01'").collect()
        if risks[r["po_id"], r["loaded_at"]] is not None and " ".join((r["category"] or "").split()).lower() in rules
    ]
    late, timely = [p for p, y in pairs if y], [p for p, y in pairs if not y]
    wins = sum((a > b) + (a == b) / 2 for a in late for b in timely)
    assert got["rules"]["test_rows"] == got["logit"]["test_rows"] == len(pairs)
    assert math.isclose(got["rules"]["auc"], wins / len(late) / len(timely), abs_tol=2e-3)
    assert math.isclose(got["rules"]["brier"], sum((p - y) ** 2 for p, y in pairs) / len(pairs), abs_tol=1e-3)
    assert 0.5 < got["logit"]["auc"] < 1 and got["logit"]["brier"] < 0.25
