"""SQL fragments for the DuckDB statements that state what the queries return.

Each query module keeps, beside its Spark code, a SQL statement computing the
same result over tables registered under their own names.  The tests run those
statements in DuckDB and compare.  These helpers spell the shared pieces once.
"""

from __future__ import annotations

CURRENT = """current_orders as (
  select d.* from (select distinct * from purchase_orders) d
  join (select po_id, max(loaded_at) as loaded_at from purchase_orders group by po_id) l
    on d.po_id = l.po_id and d.loaded_at = l.loaded_at
)"""


def nan_null(x: str) -> str:
    return f"(case when isnan({x}) or isinf({x}) then null else {x} end)"


ENRICHED = f"""enriched as (
  select *,
    cast(cast({nan_null('unit_cost')} as decimal(24,6)) * quantity as decimal(28,2)) as value_dec,
    cast({nan_null('defect_rate')} as decimal(20,8)) as defect_dec,
    cast({nan_null('unit_cost')} as decimal(20,6)) as cost_dec,
    date_diff('day', promised_delivery_date, actual_delivery_date) as days_late,
    case when actual_delivery_date is null or promised_delivery_date is null then null
         when date_diff('day', promised_delivery_date, actual_delivery_date) <= 0 then 1 else 0 end as on_time_flag,
    upper(trim(supplier_id)) as supplier_key,
    lower(trim(regexp_replace(category, '[\\s\\xa0]+', ' ', 'g'))) as category_key,
    lower(trim(regexp_replace(country_of_origin, '[\\s\\xa0]+', ' ', 'g'))) as country_key,
    strftime(po_date, '%Y-%m') as po_month
  from current_orders
)"""


def half_even_ratio(num: str, den: str, places: int, num_places: int = 0) -> str:
    """Exact num / den rounded half to even to ``places``, as a double; null when den is 0."""
    m = f"(cast(({num}) * {10 ** num_places}::hugeint as hugeint) * {10 ** places}::hugeint)"
    d = f"cast(({den}) * {10 ** num_places}::hugeint as hugeint)"
    q = f"(abs({m}) // {d})"
    r = f"(abs({m}) - {q} * {d})"
    up = f"(case when 2 * {r} > {d} or (2 * {r} = {d} and {q} % 2 = 1) then 1 else 0 end)"
    return (
        f"(case when ({den}) is null or ({den}) = 0 or ({num}) is null then null "
        f"else cast(sign({m}) * ({q} + {up}) as double) / {10 ** places} + 0.0 end)"
    )


def money(total: str) -> str:
    """An exact 2-place sum as a double, 0 when null."""
    return f"cast(coalesce({total}, 0) as double)"


def with_clause(*ctes: str) -> str:
    return "with " + ",\n".join(ctes) + "\n"
