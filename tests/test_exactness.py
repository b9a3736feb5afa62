"""Exact ratios of very large counts, ties, interval boundaries and the size of ordered tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from procura.functions.numeric import quotient_change
from procura.operators import invoices, risk, sampling
from procura.operators.ordering import with_global_order
from procura.sources.schemas import INVOICES, PURCHASE_ORDERS


def test_change_between_quotients_of_a_trillion_rows(spark):
    n = 10**12
    df = spark.createDataFrame([(n, 2 * n, n // 4, n), (n, n, n, 0), (0, 1, 1, 8)], "a bigint, b bigint, c bigint, d bigint")
    change = quotient_change((F.col("a"), F.col("b")), (F.col("c"), F.col("d")), 2)
    assert [r[0] for r in df.select(change).collect()] == [-0.25, None, 0.12]


def test_an_exact_tie_of_late_risk_goes_to_the_even_side(spark):
    day = dt.date(2024, 5, 1)
    order = ("PO-00001", "SUP-001", "MRO Supplies", "Peru", day, day, None, 1.0, 1, 0.0, dt.datetime(2024, 5, 2))
    orders = spark.createDataFrame([order], PURCHASE_ORDERS)
    master = spark.createDataFrame(
        [("SUP-001", 0.8801, 0.01, False, "Peru")],
        "supplier_id string, base_on_time_rate double, base_defect_rate double, is_underperformer boolean, country_of_origin string",
    )
    seasons = spark.createDataFrame([(5, 1.2)], "month int, delay_multiplier double")
    scored = risk.late_risk(orders, master, seasons)
    assert scored.first()["p_late"] == 0.56
    # The supplier's rate and the month's multiplier are each rounded once per order.
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("round(") <= 2


def test_a_boundary_just_below_a_bucket_edge_stays_in_its_bucket(spark):
    total = 10**10
    ranked = spark.createDataFrame([("a", total - 1, total - 1), ("b", 1, total)], "_dim string, _w bigint, _c bigint")
    got = sampling.bucketed_intervals(ranked, F.lit(total).cast("decimal(38,0)"), 10).filter("_dim = 'b'")
    assert [r["_b"] for r in got.collect()] == [1023]


def test_ranges_of_reals_and_dates(spark):
    df = spark.range(3000).select(F.col("id").cast("string").alias("k"))
    df = sampling.fill_in_range(df, "k", "real", F.lit(1.0), F.lit(1.05), "real")
    df = sampling.fill_in_range(df, "k", "day", F.lit(dt.date(2024, 2, 28)), F.lit(dt.date(2024, 3, 1)), "date")
    got = df.agg(F.sort_array(F.collect_set("real")), F.sort_array(F.collect_set("day"))).first()
    assert got[0] == [1.0, 1.01, 1.02, 1.03, 1.04, 1.05]
    assert got[1] == [dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]


def test_ranking_a_small_table_writes_few_files(spark):
    def written() -> int:
        folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        return sum(name.startswith("part-") for _, _, names in os.walk(folder) for name in names)

    before, setting = written(), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "300")
    try:
        ranked = with_global_order(spark.range(500), [F.col("id").desc()], row_number="n")
        assert {r["id"]: r["n"] for r in ranked.collect()} == {i: 500 - i for i in range(500)}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", setting)
    assert written() - before <= 16


def _orders(spark, costs_and_rates, quantity=10):
    day = dt.date(2024, 5, 1)
    rows = [
        (f"PO-{i:05}", "SUP-001", "Packaging", "Peru", day + dt.timedelta(i), day, day, cost, quantity, rate, dt.datetime(2024, 5, 2))
        for i, (cost, rate) in enumerate(costs_and_rates)
    ]
    return spark.createDataFrame(rows, PURCHASE_ORDERS)


def test_amounts_of_finer_prices_are_rounded_once(spark):
    orders, day = _orders(spark, [(0.125, 0.0)], 1000), dt.date(2024, 5, 3)
    bills = spark.createDataFrame([(1, "R-1", day, "SUP-001", "PO-00000", 1000, 0.125, day, 125.0)], INVOICES)
    assert invoices.match_invoices(bills, orders).first()["amount"] == 125.0
    money = invoices.reconcile_payments(orders, bills).first()
    assert (money["received_value"], money["billed_value"], money["unpaid_value"]) == (125.0, 125.0, 0.0)
