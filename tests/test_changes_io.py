"""Change-feed merges, incremental refresh, publishing, loading and CSV export."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from procura.operators import changes, rollups
from procura.plans import incremental, jobs
from procura.sources import schemas
from procura.sources.tables import DuplicateSupplier, SchemaMismatch, load, load_supplier_master, read_table
from tests.conftest import assert_same_rows, duckdb_rows, tables_dir


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_matches_sql(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(_rows(jobs.upsert_order_updates_job(spark, folder)), duckdb_rows(changes.UPSERT_ORDER_UPDATES_SQL, folder))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_orders_as_of_matches_sql(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(_rows(jobs.orders_as_of_job(spark, folder)), duckdb_rows(changes.ORDERS_AS_OF_SQL, folder))


def test_merge_is_idempotent_and_order_free(spark):
    folder = tables_dir("odd")
    orders, updates = load(spark, folder, "purchase_orders"), load(spark, folder, "po_updates")
    once = changes.upsert_order_updates(orders, updates)
    twice = changes.apply_updates(once, updates)
    assert_same_rows(_rows(changes.published(once)), _rows(changes.published(twice)))
    early = updates.filter(F.col("update_id") % 2 == 0)
    late = updates.filter(F.col("update_id") % 2 == 1)
    split = changes.apply_updates(changes.apply_updates(changes.initial_state(
        changes.current_orders(orders)), late), early)
    assert_same_rows(_rows(changes.published(once)), _rows(changes.published(split)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_incremental_refresh_equals_full_scorecard(spark, scale):
    folder = tables_dir(scale)
    got = jobs.incremental_scorecard_refresh_job(spark, folder)
    want = jobs.supplier_scorecard_job(spark, folder)
    assert_same_rows(_rows(got.select(*want.columns)), _rows(want))


def test_incremental_refresh_replays_a_batch_harmlessly(spark):
    folder = tables_dir("odd")
    orders, master = load(spark, folder, "purchase_orders"), load(spark, folder, "supplier_master")
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    early = orders.filter(F.col("loaded_at") < F.lit("2023-09-01").cast("timestamp_ntz"))
    late = orders.filter(F.col("loaded_at") >= F.lit("2023-09-01").cast("timestamp_ntz"))
    incremental.refresh(spark, store, early, 0, master)
    incremental.refresh(spark, store, late, 1, master)
    incremental.refresh(spark, store, late, 1, master)
    want = rollups.supplier_scorecard(orders, master)
    got = incremental.latest_scorecard(spark, store).select(*want.columns)
    assert_same_rows(_rows(got), _rows(want))


def test_csv_export_round_trips_the_master(spark):
    folder = tables_dir("odd")
    master = load(spark, folder, "supplier_master")
    got = jobs.export_tables_csv_job(spark, folder)
    assert_same_rows(_rows(got), _rows(master))


def test_csv_reader_rejects_bad_values_and_columns(spark, tmp_path):
    bad_value = tmp_path / "bad_value"
    bad_value.mkdir()
    # Made-up rows for the test: a quantity that is not a number.
    (bad_value / "a.csv").write_text(
        "po_id,supplier_id,category,country_of_origin,po_date,promised_delivery_date,actual_delivery_date,"
        "unit_cost,quantity,defect_rate,loaded_at\nPO-1,SUP-1,Packaging,Mexico,2023-01-01,2023-01-05,,1.5,ten,,"
        "2023-01-02 00:00:00\n"
    )
    with pytest.raises(Exception):
        read_table(spark, str(bad_value), schemas.PURCHASE_ORDERS, "csv").collect()
    extra = tmp_path / "extra"
    extra.mkdir()
    (extra / "a.csv").write_text("supplier_id,supplier_name,category\nSUP-1,A,Packaging\n")
    with pytest.raises(Exception):
        read_table(spark, str(extra), schemas.SUPPLIER_MASTER, "csv").collect()


def test_master_loader_rejects_repeated_ids(spark, tmp_path):
    folder = tables_dir("odd")
    master = load(spark, folder, "supplier_master")
    dup = master.unionByName(master.limit(1))
    dup.write.parquet(str(tmp_path / "m.parquet"))
    with pytest.raises(DuplicateSupplier):
        load_supplier_master(spark, str(tmp_path / "m.parquet"))


def test_parquet_loader_rejects_wrong_columns(spark, tmp_path):
    master = load(spark, tables_dir("odd"), "supplier_master").drop("category")
    master.write.parquet(str(tmp_path / "m.parquet"))
    with pytest.raises(SchemaMismatch):
        load_supplier_master(spark, str(tmp_path / "m.parquet"))
