"""Lookups: supplier attributes, category rules, seasonal factors, watchlist membership.

The order side is large and the lookup sides are keyed tables.  Rule tables
are broadcast only after their row count is checked against a bound; the
supplier master is left to the planner (and AQE), which broadcasts it while
its measured size is under the broadcast threshold and otherwise shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions import sql_text as S
from procura.functions.keys import canonical_supplier_id, category_key, supplier_key, supplier_number
from procura.operators.current import current_orders
from procura.sources.schemas import ORDER_COLUMNS

# Rule tables larger than this are joined without a broadcast.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    Counting stops after ``max_rows + 1`` rows, so the check is cheap even
    when the table turns out to be large."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


class UnknownSupplier(ValueError):
    """An order's supplier is null or absent from the supplier master."""


def master_by_key(master: DataFrame) -> DataFrame:
    """The master keyed by its exact supplier_id, renamed for a join on supplier_key."""
    return master.withColumnRenamed("supplier_id", "supplier_key")


def attach_supplier(orders: DataFrame, master: DataFrame, strict: bool = True) -> DataFrame:
    """Current orders with their supplier's master attributes.

    The order's key is its supplier_id trimmed and upper-cased; it matches a
    master id exactly.  With ``strict`` the job stops, naming a few of the
    offending orders, when any key is null or unmatched."""
    cur = current_orders(orders).select("po_id", "loaded_at", supplier_key("supplier_id").alias("supplier_key"))
    attrs = master_by_key(master).withColumn("_hit", F.lit(True))
    joined = cur.join(attrs, "supplier_key", "left")
    if strict:
        bad = joined.filter(F.col("_hit").isNull()).select("po_id", "supplier_key").limit(5).collect()
        if bad:
            shown = ", ".join(f"{r['po_id']} ({r['supplier_key']!r})" for r in bad)
            raise UnknownSupplier(f"orders with a null or unknown supplier: {shown}")
    return joined.select(
        "po_id",
        "loaded_at",
        "supplier_key",
        "supplier_name",
        "category",
        "country_of_origin",
        "base_on_time_rate",
        "base_defect_rate",
        "is_underperformer",
    )


def with_category_rules(cur: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds the matching category rule's bounds and ``_matched`` (false when none matches)."""
    r = rules.select(
        category_key("category").alias("_cat"),
        "lead_days_min",
        "lead_days_max",
        "unit_cost_min",
        "unit_cost_max",
        "quantity_min",
        "quantity_max",
        F.lit(True).alias("_matched"),
    )
    j = cur.withColumn("_cat", category_key("category")).join(bounded_broadcast(r), "_cat", "left")
    return j.withColumn("_matched", F.coalesce("_matched", F.lit(False))).drop("_cat")


def with_season(cur: DataFrame, seasons: DataFrame) -> DataFrame:
    """Adds delay_multiplier and is_peak of the po_date month (null when po_date is null)."""
    s = seasons.select(F.col("month").alias("_month"), "delay_multiplier", "is_peak")
    return cur.withColumn("_month", F.month("po_date")).join(bounded_broadcast(s), "_month", "left").drop("_month")


def attach_rules(orders: DataFrame, rules: DataFrame, seasons: DataFrame) -> DataFrame:
    """Current orders with category bounds and the month's seasonal multiplier."""
    cur = with_season(with_category_rules(current_orders(orders), rules), seasons)
    return cur.select(
        "po_id",
        "loaded_at",
        "lead_days_min",
        "lead_days_max",
        "unit_cost_min",
        "unit_cost_max",
        "quantity_min",
        "quantity_max",
        "delay_multiplier",
        "is_peak",
    )


def flag_members(df: DataFrame, keys: DataFrame, on: str = "supplier_id", flag: str = "on_watchlist") -> DataFrame:
    """Adds a boolean saying whether the row's normalised key is in a key set.

    A left join to the distinct key set, so repeated keys never repeat rows."""
    ks = keys.select(supplier_key(on).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    ks = ks.withColumn("_hit", F.lit(True))
    j = df.withColumn("_k", supplier_key(on)).join(ks, "_k", "left")
    return j.withColumn(flag, F.coalesce("_hit", F.lit(False))).drop("_k", "_hit")


def watchlist_flags(master: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every master supplier, with whether it is on the audit watchlist."""
    return flag_members(master.select("supplier_id"), watchlist)


def unknown_supplier_orders(orders: DataFrame, master: DataFrame) -> DataFrame:
    """Current orders whose supplier key is null or matches no (normalised) master id."""
    cur = current_orders(orders).select("po_id", "supplier_id", "loaded_at")
    ids = master.select(supplier_key("supplier_id").alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    keyed = cur.withColumn("_k", supplier_key("supplier_id"))
    nulls = keyed.filter(F.col("_k").isNull()).withColumn("reason", F.lit("null_supplier"))
    unknown = keyed.filter(F.col("_k").isNotNull()).join(ids, "_k", "left_anti").withColumn(
        "reason", F.lit("unknown_supplier")
    )
    return nulls.unionByName(unknown).select("po_id", "supplier_id", "loaded_at", "reason")


def supplier_history(orders: DataFrame, supplier_id: str = "SUP-007") -> DataFrame:
    """One supplier's current orders numbered by po_date (nulls last), po_id, loaded_at.

    The filter is applied before the row numbering, so only that supplier's
    orders reach the window.  A single supplier may hold many orders; the
    numbering uses the global-order helper so they are not gathered in one task."""
    from procura.operators.ordering import with_global_order

    key = supplier_id.strip().upper()
    cur = current_orders(orders).filter(supplier_key("supplier_id") == F.lit(key))
    numbered = with_global_order(
        cur,
        order=[F.col("po_date").asc_nulls_last(), F.col("po_id").asc(), F.col("loaded_at").asc()],
        row_number="seq",
    )
    return numbered.select(F.col("seq").cast("bigint").alias("seq"), *ORDER_COLUMNS)


def format_keys(df: DataFrame, id_col: str = "supplier_id", prefix: str = "SUP-", width: int = 3) -> DataFrame:
    """Canonical ids and display labels from raw ids with stray case, spaces or padding."""
    number = supplier_number(F.col(id_col))
    canon = canonical_supplier_id(number, prefix, width)
    return df.select(
        F.col(id_col).alias("raw_id"),
        number.alias("supplier_number"),
        canon.alias("canonical_id"),
        F.when(canon.isNotNull(), F.concat(F.lit("Supplier "), canon)).alias("label"),
    )


def overdue_open_orders(orders: DataFrame, as_of: str = "2024-07-01") -> DataFrame:
    """Open current orders whose promised date is before ``as_of``, with days overdue."""
    day = F.lit(as_of).cast("date")
    cur = current_orders(orders).filter(
        F.col("actual_delivery_date").isNull()
        & F.col("promised_delivery_date").isNotNull()
        & (F.col("promised_delivery_date") < day)
    )
    return cur.select(
        "po_id",
        "supplier_id",
        "promised_delivery_date",
        F.datediff(day, F.col("promised_delivery_date")).alias("days_overdue"),
    )


ATTACH_SUPPLIER_SQL = S.with_clause(S.CURRENT) + """
select o.po_id, o.loaded_at, upper(trim(o.supplier_id)) as supplier_key, m.supplier_name, m.category,
  m.country_of_origin, m.base_on_time_rate, m.base_defect_rate, m.is_underperformer
from current_orders o left join supplier_master m on m.supplier_id = upper(trim(o.supplier_id))
"""

ATTACH_RULES_SQL = S.with_clause(S.CURRENT) + """
select o.po_id, o.loaded_at, r.lead_days_min, r.lead_days_max, r.unit_cost_min, r.unit_cost_max,
  r.quantity_min, r.quantity_max, s.delay_multiplier, s.is_peak
from current_orders o
left join category_rules r on lower(trim(regexp_replace(r.category, '[\\s\\xa0]+', ' ', 'g')))
   = lower(trim(regexp_replace(o.category, '[\\s\\xa0]+', ' ', 'g')))
left join seasonal_factors s on s.month = month(o.po_date)
"""

FLAG_MEMBERS_SQL = """
select m.supplier_id, exists (select 1 from audit_watchlist w
  where upper(trim(w.supplier_id)) = upper(trim(m.supplier_id))) as on_watchlist
from supplier_master m
"""

UNKNOWN_SUPPLIER_ORDERS_SQL = S.with_clause(S.CURRENT) + """
select po_id, supplier_id, loaded_at,
  case when upper(trim(supplier_id)) is null then 'null_supplier' else 'unknown_supplier' end as reason
from current_orders o
where upper(trim(supplier_id)) is null
   or not exists (select 1 from supplier_master m where upper(trim(m.supplier_id)) = upper(trim(o.supplier_id)))
"""

SUPPLIER_HISTORY_SQL = S.with_clause(S.CURRENT) + """
select row_number() over (order by po_date asc nulls last, po_id, loaded_at)::bigint as seq,
  po_id, supplier_id, category, country_of_origin, po_date, promised_delivery_date, actual_delivery_date,
  unit_cost, quantity, defect_rate
from current_orders where upper(trim(supplier_id)) = 'SUP-007'
"""

FORMAT_KEYS_SQL = """
select supplier_id as raw_id, n as supplier_number,
  case when n is null then null else 'SUP-' || lpad(n::varchar, greatest(3, length(n::varchar))::int, '0') end as canonical_id,
  case when n is null then null else 'Supplier SUP-' || lpad(n::varchar, greatest(3, length(n::varchar))::int, '0') end as label
from (select supplier_id,
   case when regexp_full_match(trim(supplier_id), '(?i)SUP-[0-9]+')
        then cast(regexp_extract(trim(supplier_id), '(?i)SUP-([0-9]+)', 1) as hugeint)::bigint end as n
   from audit_watchlist)
"""

OVERDUE_OPEN_ORDERS_SQL = S.with_clause(S.CURRENT) + """
select po_id, supplier_id, promised_delivery_date,
  date_diff('day', promised_delivery_date, date '2024-07-01')::int as days_overdue
from current_orders
where actual_delivery_date is null and promised_delivery_date < date '2024-07-01'
"""
