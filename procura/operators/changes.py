"""Applying the receipt, correction and cancel feed to current orders.

The merged order table carries, for every changeable field, the version
(updated_at, update_id) of the value it holds.  Merging a batch of updates
keeps, per field, the value with the greatest version; cancels are sticky.
That merge is commutative, associative and idempotent, so batches may arrive
in any order, be replayed after a failure, or be merged twice: the table
ends the same.  Only updates later than the order row's ``loaded_at`` apply.

Plan: updates are joined to the keys (po_id, loaded_at) of current orders,
reduced to one row per order with ``max`` of (version, value) structs, and
joined back, so each step is a hash join or a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.operators.current import current_orders
from procura.sources.schemas import ORDER_COLUMNS

CHANGEABLE = ("actual_delivery_date", "defect_rate", "unit_cost", "quantity")
STATE_EXTRA = ["loaded_at", "cancelled", "last_changed_at"] + [f"{f}_version" for f in CHANGEABLE]


def _version_type() -> str:
    return "struct<updated_at:timestamp_ntz,update_id:bigint>"


def initial_state(cur: DataFrame) -> DataFrame:
    """Order state before any update: current rows, no versions, not cancelled."""
    cols = [F.col(c) for c in ORDER_COLUMNS] + [
        F.col("loaded_at"),
        F.lit(False).alias("cancelled"),
        F.col("loaded_at").alias("last_changed_at"),
    ]
    cols += [F.lit(None).cast(_version_type()).alias(f"{f}_version") for f in CHANGEABLE]
    return cur.select(*cols)


def _latest(field: str) -> Column:
    """Greatest (updated_at, update_id) update carrying a value for ``field``."""
    return F.max(
        F.when(
            F.col(field).isNotNull(),
            F.struct(F.col("updated_at"), F.col("update_id"), F.col(field).alias("value")),
        )
    ).alias(f"_new_{field}")


def apply_updates(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Merges a batch of updates into the order state; merging the same batch again changes nothing."""
    keys = state.select("po_id", "loaded_at").distinct()
    applying = updates.join(keys, "po_id").filter(F.col("updated_at") > F.col("loaded_at"))
    per_row = applying.groupBy("po_id", "loaded_at").agg(
        F.max((F.col("update_type") == "cancel").cast("int")).alias("_cancel"),
        F.max("updated_at").alias("_last"),
        *[_latest(f) for f in CHANGEABLE],
    )
    j = state.join(per_row, ["po_id", "loaded_at"], "left")
    out = {}
    for f in CHANGEABLE:
        new = F.col(f"_new_{f}")
        new_version = F.struct(new["updated_at"].alias("updated_at"), new["update_id"].alias("update_id"))
        take = new.isNotNull() & (F.col(f"{f}_version").isNull() | (new_version > F.col(f"{f}_version")))
        out[f] = F.when(take, new["value"]).otherwise(F.col(f))
        out[f"{f}_version"] = F.when(take, new_version).otherwise(F.col(f"{f}_version"))
    out["cancelled"] = F.col("cancelled") | F.coalesce(F.col("_cancel") == 1, F.lit(False))
    out["last_changed_at"] = F.greatest(F.col("last_changed_at"), F.col("_last"))
    merged = j.withColumns(out)
    return merged.select(*ORDER_COLUMNS, *STATE_EXTRA)


def published(state: DataFrame) -> DataFrame:
    """The merged order table: rows not cancelled, the ten order columns and last_changed_at."""
    return state.filter(~F.col("cancelled")).select(*ORDER_COLUMNS, "last_changed_at")


def upsert_order_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Current orders with the change feed merged in (state columns kept for further merges)."""
    return apply_updates(initial_state(current_orders(orders)), updates)


def orders_as_of(orders: DataFrame, updates: DataFrame, as_of: str = "2024-08-15 00:00:00") -> DataFrame:
    """The order table as known at ``as_of``: rows loaded and updates received by then."""
    t = F.lit(as_of).cast("timestamp_ntz")
    known_orders = orders.filter(F.col("loaded_at") <= t)
    known_updates = updates.filter(F.col("received_at") <= t)
    return published(upsert_order_updates(known_orders, known_updates))


_UPSERT_CTES = """
, u as (select distinct * from po_updates),
a as (select u.*, c.loaded_at as row_loaded_at from u join (select distinct po_id, loaded_at from current_orders) c
   on u.po_id = c.po_id and u.updated_at > c.loaded_at),
r as (select po_id, row_loaded_at as loaded_at, bool_or(update_type = 'cancel') as cancel, max(updated_at) as last,
   arg_max(actual_delivery_date, (updated_at, update_id)) filter (where actual_delivery_date is not null) as n_actual,
   arg_max(defect_rate, (updated_at, update_id)) filter (where defect_rate is not null) as n_defect,
   arg_max(unit_cost, (updated_at, update_id)) filter (where unit_cost is not null) as n_cost,
   arg_max(quantity, (updated_at, update_id)) filter (where quantity is not null) as n_qty
   from a group by 1, 2)
select o.po_id, o.supplier_id, o.category, o.country_of_origin, o.po_date, o.promised_delivery_date,
  coalesce(r.n_actual, o.actual_delivery_date) as actual_delivery_date,
  coalesce(r.n_cost, o.unit_cost) as unit_cost,
  coalesce(r.n_qty, o.quantity) as quantity,
  coalesce(r.n_defect, o.defect_rate) as defect_rate,
  greatest(o.loaded_at, coalesce(r.last, o.loaded_at)) as last_changed_at
from current_orders o left join r on r.po_id = o.po_id and r.loaded_at = o.loaded_at
where not coalesce(r.cancel, false)
"""


def _current_sql(po_filter: str = "", upd_filter: str = "") -> str:
    return f"""with purchase_orders_f as (select * from purchase_orders {po_filter}),
current_orders as (
  select d.* from (select distinct * from purchase_orders_f) d
  join (select po_id, max(loaded_at) as loaded_at from purchase_orders_f group by po_id) l
    on d.po_id = l.po_id and d.loaded_at = l.loaded_at
), po_updates_f as (select * from po_updates {upd_filter})"""


UPSERT_ORDER_UPDATES_SQL = _current_sql() + _UPSERT_CTES.replace("from po_updates", "from po_updates_f")
ORDERS_AS_OF_SQL = _current_sql(
    "where loaded_at <= timestamp '2024-08-15 00:00:00'", "where received_at <= timestamp '2024-08-15 00:00:00'"
) + _UPSERT_CTES.replace("from po_updates", "from po_updates_f")
