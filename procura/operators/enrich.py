"""Order-level derived columns: value, lateness, on-time flag, schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions.dates import days_between
from procura.functions.numeric import nan_to_null
from procura.operators.current import current_orders
from procura.sources.schemas import ORDER_COLUMNS


def total_value_exact(unit_cost: str = "unit_cost", quantity: str = "quantity"):
    """unit_cost x quantity as an exact decimal rounded half to even to 2 places.

    Null when either operand is null, NaN or infinite."""
    cost = nan_to_null(F.col(unit_cost)).cast("decimal(24,6)")
    return F.bround(cost * F.col(quantity).cast("decimal(10,0)"), 2).cast("decimal(28,2)")


def days_late_col():
    return days_between("actual_delivery_date", "promised_delivery_date")


def on_time_flag_col(days_late):
    return F.when(days_late.isNotNull(), F.when(days_late <= 0, F.lit(1)).otherwise(F.lit(0)))


def with_delivery_metrics(orders: DataFrame, keep_exact_value: bool = False) -> DataFrame:
    """Adds total_value, days_late and on_time_flag to order rows.

    With ``keep_exact_value`` the exact decimal value is kept as
    ``total_value_dec`` so that rollups can sum it without rounding drift.
    """
    days_late = days_late_col()
    value = total_value_exact()
    out = orders.withColumns(
        {
            "total_value_dec": value,
            "total_value": value.cast("double"),
            "days_late": days_late,
        }
    ).withColumn("on_time_flag", on_time_flag_col(F.col("days_late")))
    return out if keep_exact_value else out.drop("total_value_dec")


def enrich_orders(orders: DataFrame) -> DataFrame:
    """Current orders with total_value, days_late and on_time_flag; no row dropped."""
    cur = current_orders(orders)
    return with_delivery_metrics(cur).select(*ORDER_COLUMNS, "total_value", "days_late", "on_time_flag")


def core_orders(orders: DataFrame) -> DataFrame:
    """The published core order table: enriched current orders without total_value."""
    return enrich_orders(orders).drop("total_value")


def schedule_dates(orders: DataFrame) -> DataFrame:
    """Rebuilds promised and actual dates from order date, lead time and delay.

    lead_days = promised - po_date and delay_days = actual - promised; then
    promised = po_date + lead_days and actual = the later of promised +
    delay_days and the day after ordering.  A null input never becomes a date.
    """
    cur = current_orders(orders)
    lead = days_between("promised_delivery_date", "po_date")
    delay = days_between("actual_delivery_date", "promised_delivery_date")
    out = cur.select("po_id", "loaded_at", "po_date", lead.alias("lead_days"), delay.alias("delay_days"))
    promised = F.date_add("po_date", F.col("lead_days"))
    raw_actual = F.date_add(promised, F.col("delay_days"))
    actual = F.when(raw_actual.isNotNull() & F.col("po_date").isNotNull(),
                    F.greatest(raw_actual, F.date_add("po_date", 1)))
    return out.select("po_id", "loaded_at", "lead_days", "delay_days", promised.alias("promised"), actual.alias("actual"))
