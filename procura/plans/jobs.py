"""Named jobs over a folder of procurement tables.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``purchase_orders.parquet``, ``po_updates.parquet``, ``supplier_master.parquet``,
``audit_watchlist.parquet``, ``invoices.parquet``, ``category_rules.parquet``
and ``seasonal_factors.parquet``, and returns a lazy DataFrame (jobs with side
effects, such as publishing, run them before returning their report).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procura.operators import billing, changes, durations, enrich, history, invoices, joins, lateness, logit, profile, quality, restatements, risk, rollups, sampling, signals, sketches
from procura.operators.current import current_orders
from procura.operators.ordering import materialise
from procura.plans import incremental, publish
from procura.session import new_run_dir
from procura.sources.schemas import SUPPLIER_MASTER
from procura.sources.sinks import write_csv
from procura.sources.tables import load, load_purchase_orders, load_supplier_master, read_table, table_path


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "purchase_orders")


def _master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "supplier_master")


def current_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per po_id, the distinct rows with the latest loaded_at."""
    return current_orders(_orders(spark, tables_dir))


def enrich_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.enrich_orders(_orders(spark, tables_dir))


def core_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.core_orders(_orders(spark, tables_dir))


def schedule_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.schedule_dates(_orders(spark, tables_dir))


def supplier_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.supplier_kpis(_orders(spark, tables_dir))


def supplier_scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.supplier_scorecard(_orders(spark, tables_dir), _master(spark, tables_dir))


def monthly_trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.monthly_trends(_orders(spark, tables_dir))


def category_scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.category_scorecard(_orders(spark, tables_dir))


def country_scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.country_scorecard(_orders(spark, tables_dir))


def supplier_monthly_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.supplier_monthly_kpis(_orders(spark, tables_dir))


def spend_by_country_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.spend_by_country_category(_orders(spark, tables_dir))


def cumulative_category_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.cumulative_category_spend(_orders(spark, tables_dir))


def top_suppliers_by_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.top_suppliers_by_spend(_orders(spark, tables_dir))


def month_over_month_trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.month_over_month_trends(_orders(spark, tables_dir))


def rolling_supplier_on_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.rolling_supplier_on_time(_orders(spark, tables_dir))


def lead_time_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.lead_time_stats(_orders(spark, tables_dir))


def delivery_delay_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.delivery_delay_histogram(_orders(spark, tables_dir))


def watchlist_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.watchlist_performance(_orders(spark, tables_dir), load(spark, tables_dir, "audit_watchlist"))


def _load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load(spark, tables_dir, name)


# Quality rules
def check_delivery_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_delivery_order(_orders(spark, tables_dir))


def check_unit_cost_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unit_cost(_orders(spark, tables_dir))


def check_quantity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_quantity(_orders(spark, tables_dir))


def check_defect_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_defect_rate(_orders(spark, tables_dir))


def check_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(_orders(spark, tables_dir))


def check_escalation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.check_escalation(_orders(spark, tables_dir), "SUP-007")


def check_category_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_category_ranges(_orders(spark, tables_dir), _load(spark, tables_dir, "category_rules"))


def check_supplier_master_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_supplier_master(_master(spark, tables_dir), _load(spark, tables_dir, "category_rules"))


def quality_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports every order rule and raises QualityGateFailed when one fails."""
    return quality.quality_gate(_orders(spark, tables_dir))


def quarantine_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes valid and quarantined current orders under the work folder and returns their flags."""
    out = new_run_dir(spark, "quarantine")
    return quality.split_quarantine(
        _orders(spark, tables_dir), _master(spark, tables_dir), f"{out}/orders", f"{out}/quarantine"
    )


# Lookups
def attach_supplier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-strict: unmatched orders keep null attributes (strict mode raises on them)."""
    return joins.attach_supplier(_orders(spark, tables_dir), _master(spark, tables_dir), strict=False)


def attach_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.attach_rules(
        _orders(spark, tables_dir), _load(spark, tables_dir, "category_rules"), _load(spark, tables_dir, "seasonal_factors")
    )


def flag_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.watchlist_flags(_master(spark, tables_dir), _load(spark, tables_dir, "audit_watchlist"))


def unknown_supplier_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.unknown_supplier_orders(_orders(spark, tables_dir), _master(spark, tables_dir))


def supplier_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.supplier_history(_orders(spark, tables_dir), "SUP-007")


def format_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.format_keys(_load(spark, tables_dir, "audit_watchlist"))


def overdue_open_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.overdue_open_orders(_orders(spark, tables_dir), "2024-07-01")


# Profiles
def order_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.order_profile(_orders(spark, tables_dir))


def null_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_counts(_orders(spark, tables_dir))


def overall_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.overall_kpis(_orders(spark, tables_dir))


def repeated_order_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.repeated_order_report(_orders(spark, tables_dir))


def late_arrival_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.late_arrival_report(_orders(spark, tables_dir))


def update_feed_lag_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.update_feed_lag_report(_load(spark, tables_dir, "po_updates"))


def reconcile_rollups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.reconcile_rollups(_orders(spark, tables_dir))


# Signals
def defect_escalation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.defect_escalation(_orders(spark, tables_dir))


def escalation_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.escalation_ranking(_orders(spark, tables_dir))


def seasonal_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.seasonal_profile(_orders(spark, tables_dir))


def find_underperformers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.find_underperformers(_orders(spark, tables_dir), _master(spark, tables_dir))


def spend_concentration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.spend_concentration(_orders(spark, tables_dir))


def spend_pareto_cutoff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.spend_pareto_cutoff(_orders(spark, tables_dir), 0.8)


def underperformer_flag_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.underperformer_flag_audit(_orders(spark, tables_dir), _master(spark, tables_dir))


def defect_trend_slope_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.defect_trend_slope(_orders(spark, tables_dir))


# Risk
def _risk_inputs(spark: SparkSession, tables_dir: str):
    return _orders(spark, tables_dir), _master(spark, tables_dir), _load(spark, tables_dir, "seasonal_factors")


def late_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.late_risk(*_risk_inputs(spark, tables_dir))


def open_order_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.open_order_risk(*_risk_inputs(spark, tables_dir))


def open_exposure_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.open_exposure_by_country(*_risk_inputs(spark, tables_dir))


def late_risk_calibration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.late_risk_calibration(*_risk_inputs(spark, tables_dir))


def defect_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.defect_bands(_orders(spark, tables_dir), _master(spark, tables_dir))


def defect_band_breaches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.defect_band_breaches(_orders(spark, tables_dir), _master(spark, tables_dir))


# Sampling
def sample_exact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.sample_exact(_master(spark, tables_dir), "supplier_id", 12, 42, "audit", ("SUP-007",))


def assign_weighted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.assign_weighted(_master(spark, tables_dir))


def fill_in_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.simulated_lead_days(_orders(spark, tables_dir), _load(spark, tables_dir, "category_rules"))


def assign_skewed_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.assign_skewed_keys(_orders(spark, tables_dir), _master(spark, tables_dir))


def dirichlet_supplier_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.dirichlet_supplier_assignment(_orders(spark, tables_dir), _master(spark, tables_dir), 0.8)


# Sketches
def approx_distinct_suppliers_per_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_suppliers_per_month(_orders(spark, tables_dir))


def days_late_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.days_late_quantiles(_orders(spark, tables_dir))


def unit_cost_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.unit_cost_quantiles(_orders(spark, tables_dir))


def heavy_hitter_suppliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_hitter_suppliers(_orders(spark, tables_dir))


def sampled_on_time_estimate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.sampled_on_time_estimate(_orders(spark, tables_dir))


# Sources and sinks
def load_purchase_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed order rows read with the declared schema; wrong columns or types stop the job."""
    return load_purchase_orders(spark, table_path(tables_dir, "purchase_orders"))


def load_supplier_master_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The supplier master read with its declared schema; repeated or null ids stop the job."""
    return load_supplier_master(spark, table_path(tables_dir, "supplier_master"))


def export_tables_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the supplier master as CSV under the work folder and reads it back with its schema."""
    out = new_run_dir(spark, "export") + "/supplier_master"
    write_csv(_master(spark, tables_dir), out)
    return read_table(spark, out, SUPPLIER_MASTER, "csv")


def publish_star_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes under the work folder; raises QualityGateFailed, writing nothing, when a rule fails."""
    return publish.publish_star_schema(
        spark,
        table_path(tables_dir, "purchase_orders"),
        table_path(tables_dir, "supplier_master"),
        new_run_dir(spark, "star"),
    )


# Change feed
def upsert_order_updates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the feed, writes the merged order table under the work folder and returns it."""
    out = new_run_dir(spark, "orders-merged")
    changes.upsert_order_updates(_orders(spark, tables_dir), _load(spark, tables_dir, "po_updates")).write.parquet(out)
    return changes.published(spark.read.parquet(out))


def orders_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.orders_as_of(_orders(spark, tables_dir), _load(spark, tables_dir, "po_updates"), "2024-08-15 00:00:00")


def incremental_scorecard_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two refreshes (rows loaded before 2024-01-01, then the rest) of a scorecard store under the work folder."""
    store = new_run_dir(spark, "scorecard-store")
    return incremental.refresh_in_batches(
        spark, store, _orders(spark, tables_dir), _master(spark, tables_dir), ["2024-01-01 00:00:00"]
    )


# Risk model
def _model_inputs(spark: SparkSession, tables_dir: str):
    return (
        _orders(spark, tables_dir),
        _master(spark, tables_dir),
        _load(spark, tables_dir, "seasonal_factors"),
        _load(spark, tables_dir, "category_rules"),
    )


def late_delivery_logit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logit.late_delivery_logit(*_model_inputs(spark, tables_dir))


def late_delivery_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logit.late_delivery_scores(*_model_inputs(spark, tables_dir))


def delivery_degradation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.delivery_degradation(_orders(spark, tables_dir))


def supplier_lead_time_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.supplier_lead_time_drift(_orders(spark, tables_dir))


def open_order_aging_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.open_order_aging(_orders(spark, tables_dir), "2024-07-01")


def defect_cost_by_supplier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.defect_cost_by_supplier(_orders(spark, tables_dir))


def late_delivery_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logit.late_delivery_backtest(*_model_inputs(spark, tables_dir))


def order_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.order_history(_orders(spark, tables_dir), load(spark, tables_dir, "po_updates"))


def reconcile_payments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoices.reconcile_payments(_orders(spark, tables_dir), load(spark, tables_dir, "invoices"))


def match_invoices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes payable lines to a payment table and held lines with their reasons to an exceptions table; returns both."""
    run = new_run_dir(spark, "invoices")
    lines = materialise(invoices.match_invoices(load(spark, tables_dir, "invoices"), _orders(spark, tables_dir)))
    lines.filter("is_payable").select("invoice_line_id", "amount").write.parquet(f"{run}/payments")
    lines.filter("not is_payable").select("invoice_line_id", "amount", "reasons").write.parquet(f"{run}/exceptions")
    return lines


def payment_allocation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which received orders each payment settles, a supplier's oldest first, and what stays unpaid or unused."""
    return billing.payment_allocation(_orders(spark, tables_dir), load(spark, tables_dir, "invoices"))


def invoice_price_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoiced price beside the order price known on the invoice date."""
    return billing.invoice_price_as_of(
        load(spark, tables_dir, "invoices"), _orders(spark, tables_dir), load(spark, tables_dir, "po_updates")
    )


def similar_invoices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices of a supplier that are close in date and amount but carry different numbers."""
    return billing.similar_invoices(load(spark, tables_dir, "invoices"))


def delivery_time_survival_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier, the share of orders still undelivered by days since ordering, open orders included."""
    return durations.delivery_time_survival(_orders(spark, tables_dir))


def spend_restatements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order month's spend as it was known at every later month end, with the change since the one before."""
    return restatements.spend_restatements(_orders(spark, tables_dir), load(spark, tables_dir, "po_updates"))


def lateness_change_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each supplier's order history cut where its lateness moved to another level."""
    return lateness.lateness_change_points(_orders(spark, tables_dir))


def distinct_suppliers_any_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores one sketch of active suppliers per month, then answers every span of months from the stored ones."""
    stored = f"{new_run_dir(spark, 'suppliers')}/monthly_sketches"
    sketches.monthly_supplier_sketches(_orders(spark, tables_dir)).write.parquet(stored)
    return sketches.distinct_suppliers_any_period(spark.read.parquet(stored))
