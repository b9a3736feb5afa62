"""Laws: results that must not change under repartitioning, repetition or re-application."""

from __future__ import annotations

from pyspark.sql import functions as F

from procura.operators import joins, rollups, sampling
from procura.operators.current import current_orders
from procura.sources.tables import load
from tests.conftest import assert_same_rows, tables_dir


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_samples_do_not_depend_on_partitioning(spark):
    master = load(spark, tables_dir("sf0.01"), "supplier_master")
    a = sampling.sample_exact(master, n=12)
    b = sampling.sample_exact(master.repartition(7, "supplier_name"), n=12)
    assert_same_rows(rows(a), rows(b))
    c = sampling.assign_weighted(master.repartition(3))
    assert_same_rows(rows(sampling.assign_weighted(master)), rows(c))


def test_rollups_do_not_depend_on_partitioning(spark):
    orders = load(spark, tables_dir("odd"), "purchase_orders")
    shuffled = orders.repartition(13, "category")
    assert_same_rows(rows(rollups.supplier_kpis(orders)), rows(rollups.supplier_kpis(shuffled)))
    assert_same_rows(rows(rollups.monthly_trends(orders)), rows(rollups.monthly_trends(shuffled)))


def test_current_orders_are_idempotent(spark):
    orders = load(spark, tables_dir("odd"), "purchase_orders")
    once = current_orders(orders)
    assert_same_rows(rows(once), rows(current_orders(once)))


def test_canonical_ids_are_fixed_points(spark):
    watch = load(spark, tables_dir("odd"), "audit_watchlist")
    first = joins.format_keys(watch).select(F.col("canonical_id").alias("supplier_id")).filter("supplier_id is not null")
    again = joins.format_keys(first)
    assert again.filter(F.col("raw_id") != F.col("canonical_id")).count() == 0


def test_rollups_add_up_to_the_fact(spark):
    from procura.operators.profile import reconcile_rollups

    clean = load(spark, tables_dir("sf0.01"), "purchase_orders").filter(
        F.col("supplier_id").isNotNull() & F.col("category").isNotNull() & F.col("po_date").isNotNull()
    )
    got = reconcile_rollups(clean).collect()
    assert all(r["balanced"] for r in got)


def test_fill_in_range_stays_within_bounds(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"), F.lit(3).alias("lo"), F.lit(9).alias("hi"))
    got = sampling.fill_in_range(df, "k", "v", F.col("lo"), F.col("hi"), "int", 42, "t").agg(
        F.min("v"), F.max("v"), F.count_distinct("v")
    ).first()
    assert tuple(got) == (3, 9, 7)
