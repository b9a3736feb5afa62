"""One declared schema per table.  Types are never inferred."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """A nullable StructType from 'name type, name type, ...' (flat tables only)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


ORDER_COLUMNS = [
    "po_id",
    "supplier_id",
    "category",
    "country_of_origin",
    "po_date",
    "promised_delivery_date",
    "actual_delivery_date",
    "unit_cost",
    "quantity",
    "defect_rate",
]

PURCHASE_ORDERS = _schema(
    "po_id string, supplier_id string, category string, country_of_origin string, po_date date, "
    "promised_delivery_date date, actual_delivery_date date, unit_cost double, quantity int, "
    "defect_rate double, loaded_at timestamp_ntz"
)

PO_UPDATES = _schema(
    "update_id bigint, po_id string, update_type string, updated_at timestamp_ntz, received_at timestamp_ntz, "
    "actual_delivery_date date, defect_rate double, unit_cost double, quantity int"
)

INVOICES = _schema(
    "invoice_line_id bigint, invoice_no string, invoice_date date, supplier_id string, po_id string, quantity int, "
    "unit_price double, paid_on date, paid_amount double"
)

SUPPLIER_MASTER = _schema(
    "supplier_id string, supplier_name string, category string, country_of_origin string, "
    "base_on_time_rate double, base_defect_rate double, is_underperformer boolean"
)

AUDIT_WATCHLIST = _schema("supplier_id string, reason string, added_on date, added_by string, note string")

CATEGORY_RULES = _schema(
    "category string, order_weight double, unit_cost_min double, unit_cost_max double, lead_days_min int, "
    "lead_days_max int, quantity_min int, quantity_max int, base_defect_min double, base_defect_max double"
)

SEASONAL_FACTORS = _schema("month int, delay_multiplier double, is_peak boolean")

SCHEMAS = {
    "purchase_orders": PURCHASE_ORDERS,
    "po_updates": PO_UPDATES,
    "supplier_master": SUPPLIER_MASTER,
    "audit_watchlist": AUDIT_WATCHLIST,
    "category_rules": CATEGORY_RULES,
    "invoices": INVOICES,
    "seasonal_factors": SEASONAL_FACTORS,
}

# Published tables of the star schema.
ENRICHED_ORDERS = _schema(
    "po_id string, supplier_id string, category string, country_of_origin string, po_date date, "
    "promised_delivery_date date, actual_delivery_date date, unit_cost double, quantity int, defect_rate double, "
    "total_value double, days_late int, on_time_flag int"
)

SUPPLIER_KPIS = _schema(
    "supplier_id string, total_orders bigint, on_time_count bigint, avg_days_late double, avg_defect_rate double, "
    "total_spend double, avg_unit_cost double, on_time_pct double"
)

SUPPLIER_SCORECARD = _schema(
    "supplier_id string, total_orders bigint, on_time_count bigint, avg_days_late double, avg_defect_rate double, "
    "total_spend double, avg_unit_cost double, on_time_pct double, supplier_name string, category string, "
    "country_of_origin string, is_underperformer boolean"
)

MONTHLY_TRENDS = _schema(
    "po_month string, category string, order_count bigint, on_time_pct double, avg_days_late double, "
    "avg_defect_rate double, total_spend double"
)

RULE_RESULT = _schema("rule string, violations bigint, passed boolean")
