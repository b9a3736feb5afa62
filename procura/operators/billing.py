"""Invoices over time: which orders payments settle, what price was known when billed, and bills that look alike.

Invoice lines that were sent again carry the same ``invoice_line_id`` and count
once.  Ids are compared trimmed and upper-cased; null equals nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.functions import sql_text as S
from procura.functions.keys import supplier_key
from procura.functions.numeric import half_even, nan_to_null, to_decimal
from procura.operators.current import current_orders
from procura.operators.enrich import total_value_exact
from procura.operators.ordering import materialise, with_global_order

#: Debts and payments that meet in one slice of a supplier's money, on average.
SLICE_ROWS = 16


def _spans(rows: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """supplier, the id ``name``, ``start`` and ``end``: where each row's value lies when all values are laid end to end by supplier and ``order``."""
    summed = with_global_order(rows, [F.col("supplier"), *order], running_sums={"end": F.col("value")})
    return materialise(summed.select("supplier", name, (F.col("end") - F.col("value")).alias("start"), "end"))


def payment_allocation(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """What each payment settles of each received order, a supplier's oldest debts first.

    Laid end to end, a supplier's debts and its payments are two rows of spans over the same money, and a payment
    settles an order where their spans overlap.  What lies beyond the other side's total is unpaid (no invoice line) or
    unused (no order).  Without a supplier nothing is settled.  The money of a supplier is cut into slices that
    hold few spans each, so even a supplier with most of the orders is joined in many tasks."""
    debts = current_orders(orders).filter("actual_delivery_date is not null").select(
        supplier_key("supplier_id").alias("supplier"), "po_id", "actual_delivery_date", total_value_exact().alias("value")
    ).filter("value > 0")
    payments = invoices.dropDuplicates(["invoice_line_id"]).select(
        supplier_key("supplier_id").alias("supplier"), "invoice_line_id", "paid_on", to_decimal(F.col("paid_amount"), 2).cast("decimal(28,2)").alias("value")
    ).filter("value > 0")
    debts = _spans(debts, "po_id", [F.col("actual_delivery_date"), F.col("po_id"), F.col("value")])
    payments = _spans(payments, "invoice_line_id", [F.col("paid_on").asc_nulls_last(), F.col("invoice_line_id")])

    none = F.lit(None).cast("decimal(38,2)")
    sides = debts.select("supplier", F.col("start").alias("debt_from"), F.col("end").alias("debt_to"), none.alias("paid_from"), none.alias("paid_to")).unionAll(
        payments.select("supplier", none, none, "start", "end")
    )
    total = lambda side: F.coalesce(F.max(f"{side}_to") - F.min(f"{side}_from"), F.lit(0)).alias(side)
    totals = sides.groupBy("supplier").agg(
        total("debt"), total("paid"), F.min("debt_from").alias("debt_from"), F.min("paid_from").alias("paid_from"), F.ceil(F.count("*") / SLICE_ROWS).alias("slices")
    ).withColumnRenamed("supplier", "own")
    width = F.greatest("debt", "paid").cast("double") / F.col("slices")
    slice_of = lambda money: F.floor(money.cast("double") / F.col("width"))

    def sliced(rows: DataFrame, name: str, side: str, other: str, apart: int) -> DataFrame:
        """Rows by the slices of their supplier's money that they reach into, up to the ``other`` side's total.  What lies
        beyond comes as a span of its own, in a slice below zero, where nothing of the other side is."""
        joined = rows.join(totals, F.col("supplier").eqNullSafe(F.col("own"))).select(
            "supplier", name, *[(F.col(c) - F.col(f"{side}_from")).alias(c) for c in ("start", "end")], width.alias("width"),
            F.when(F.col("supplier").isNull(), F.lit(0)).otherwise(F.col(other)).alias("settled"),
        )
        rest = F.greatest("start", "settled")
        met = F.when(F.col("start") < F.col("settled"), F.sequence(slice_of(F.col("start")), slice_of(F.col("end"))))
        beyond = F.when(F.col("end") > rest, F.array(-2 * slice_of(F.col("start")) - apart))
        slices = F.explode(F.concat(*[F.coalesce(x, F.array().cast("array<bigint>")) for x in (met, beyond)]))
        placed = joined.select("supplier", name, "start", "end", "width", rest.alias("rest"), slices.alias("slice"))
        return placed.select("supplier", name, F.when(F.col("slice") < 0, F.col("rest")).otherwise(F.col("start")).alias("start"), "end", "width", "slice")

    a, b = sliced(debts, "po_id", "debt", "paid", 1).alias("a"), sliced(payments, "invoice_line_id", "paid", "debt", 2).alias("b")
    start, end = F.greatest("a.start", "b.start"), F.least("a.end", "b.end")
    # Two spans may share several slices; the one where their overlap starts counts.
    once = F.floor(start.cast("double") / F.col("a.width")) == F.col("a.slice")
    on = (F.col("a.supplier") == F.col("b.supplier")) & (F.col("a.slice") == F.col("b.slice")) & (start < end) & once
    # Of a pair this is the overlap; alone, only a span below zero counts, and whole.
    part = F.when((F.col("a.slice") == F.col("b.slice")) | (F.coalesce("a.slice", "b.slice") < 0), end - start)
    every = a.join(b, on, "full").select(F.coalesce("a.supplier", "b.supplier").alias("supplier_id"), "invoice_line_id", "po_id", part.alias("amount"))
    return every.filter("amount is not null").groupBy("supplier_id", "invoice_line_id", "po_id").agg(F.sum("amount").cast("double").alias("amount"))


def invoice_price_as_of(invoices: DataFrame, orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Every invoice line with the order's price as it was known at the end of the invoice date, and the difference.

    The price known is that of the latest order row landed by then, or of the latest correction received by then if it
    was made after that row landed.  Only the last row and correction of a day can matter, so an order takes part with at most
    a row per calendar day, however often it was sent or billed."""
    lines = invoices.dropDuplicates(["invoice_line_id"]).select(
        "invoice_line_id", supplier_key("po_id").alias("po"), "invoice_date", nan_to_null(F.col("unit_price")).alias("unit_price")
    )
    landed = orders.groupBy(supplier_key("po_id").alias("po"), F.to_date("loaded_at").alias("day")).agg(
        F.max(F.struct("loaded_at", nan_to_null(F.col("unit_cost")).alias("cost"))).alias("landed")
    )
    corrected = updates.filter(nan_to_null(F.col("unit_cost")).isNotNull()).groupBy(
        supplier_key("po_id").alias("po"), F.to_date("received_at").alias("day")
    ).agg(F.max(F.struct("updated_at", "update_id", F.col("unit_cost").alias("cost"))).alias("corrected"))
    known = (
        lines.select("po", "invoice_date").dropna().distinct()
        .join(landed.unionByName(corrected, allowMissingColumns=True), "po").filter("day <= invoice_date")
        .groupBy("po", "invoice_date").agg(F.max("landed").alias("landed"), F.max("corrected").alias("corrected"))
        .filter("landed is not null")
        .select("po", "invoice_date", F.when(F.col("corrected.updated_at") > F.col("landed.loaded_at"), F.col("corrected.cost")).otherwise(F.col("landed.cost")).alias("known_price"))
    )
    exact = lambda c: F.col(c).cast("decimal(24,6)")
    difference = half_even(exact("unit_price") - exact("known_price"), 2)
    return lines.join(known, ["po", "invoice_date"], "left").select("invoice_line_id", "unit_price", "known_price", difference.alias("price_difference"))


def similar_invoices(invoices: DataFrame, days: int = 7, percent: int = 1) -> DataFrame:
    """Pairs of a supplier's invoices under different numbers, at most ``days`` apart, with amounts within ``percent`` of the larger.

    Invoices are filed in cells of time and of the logarithm of their amount, wide enough that a match lies in the same or
    a neighbouring cell; one side of the join is copied to its neighbours.  So only invoices close in both are compared,
    and each pair once."""
    lines = invoices.dropDuplicates(["invoice_line_id"]).select(
        supplier_key("supplier_id").alias("supplier_id"), supplier_key("invoice_no").alias("number"), "invoice_date",
        total_value_exact("unit_price").alias("value"),
    ).dropna(subset=["supplier_id"])
    bills = lines.groupBy("supplier_id", "number").agg(F.min("invoice_date").alias("date"), F.sum("value").alias("amount")).filter("amount > 0")
    # A little wider than the largest ratio of a match, so rounding can't push one two cells away.
    step = -F.log(F.lit(1 - percent / 100)) * 1.001
    filed = bills.withColumns({"week": F.floor(F.unix_date("date") / (days + 1)), "size": F.floor(F.log(F.col("amount").cast("double")) / step)})
    near = lambda c: F.explode(F.array(F.col(c) - 1, F.col(c), F.col(c) + 1)).alias(c)
    copied = filed.select("supplier_id", "number", "date", "amount", near("week"), "size").select("supplier_id", "number", "date", "amount", "week", near("size"))
    a, b = filed.alias("a"), copied.alias("b")
    apart = F.abs(F.datediff("a.date", "b.date"))
    close = F.abs(F.col("a.amount") - F.col("b.amount")) * 100 <= F.greatest("a.amount", "b.amount") * percent
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("supplier_id", "week", "size")]
    return a.join(b, [*same, F.col("a.number") < F.col("b.number"), apart <= days, close]).select(
        "a.supplier_id", F.col("a.number").alias("invoice_no_1"), F.col("b.number").alias("invoice_no_2"),
        F.col("a.amount").cast("double").alias("amount_1"), F.col("b.amount").cast("double").alias("amount_2"), apart.alias("days_apart"),
    )


_VALUE = "cast(cast({price} as decimal(24,6)) * quantity as decimal(28,2))"
_LINES = "lines as (select distinct on (invoice_line_id) * from invoices)"

PAYMENT_ALLOCATION_SQL = S.with_clause(S.CURRENT, _LINES) + f"""
, debts as (select upper(trim(supplier_id)) as s, po_id, actual_delivery_date as day, {_VALUE.format(price=S.nan_null('unit_cost'))} as v
  from current_orders where actual_delivery_date is not null),
payments as (select upper(trim(supplier_id)) as s, invoice_line_id as line, paid_on, cast({S.nan_null('paid_amount')} as decimal(28,2)) as v from lines),
d as (select *, sum(v) over (partition by s order by day, po_id, v rows unbounded preceding) as hi from debts where v > 0),
p as (select *, sum(v) over (partition by s order by paid_on nulls last, line rows unbounded preceding) as hi from payments where v > 0),
td as (select s, max(hi) as t from d where s is not null group by s), tp as (select s, max(hi) as t from p where s is not null group by s),
parts as (
  select d.s, line, po_id, least(d.hi, p.hi) - greatest(d.hi - d.v, p.hi - p.v) as amount
    from d join p on d.s = p.s and d.hi - d.v < p.hi and p.hi - p.v < d.hi
  union all select d.s, null, po_id, d.hi - greatest(d.hi - d.v, coalesce(t, 0)) from d left join tp on d.s = tp.s where d.hi > coalesce(t, 0)
  union all select p.s, line, null, p.hi - greatest(p.hi - p.v, coalesce(t, 0)) from p left join td on p.s = td.s where p.hi > coalesce(t, 0))
select s, line, po_id, sum(amount)::double from parts group by s, line, po_id
"""

INVOICE_PRICE_AS_OF_SQL = S.with_clause(_LINES) + f"""
, l as (select invoice_line_id, upper(trim(po_id)) as p, {S.nan_null('unit_price')} as price, invoice_date + interval 1 day as midnight from lines),
o as (select upper(trim(po_id)) as p, loaded_at, {S.nan_null('unit_cost')} as cost from purchase_orders),
u as (select upper(trim(po_id)) as p, received_at, updated_at, update_id, {S.nan_null('unit_cost')} as cost from po_updates),
landed as (select invoice_line_id, max(loaded_at) as latest from l join o on l.p = o.p and loaded_at < midnight group by invoice_line_id),
base as (select invoice_line_id, any_value(latest) as latest, max(cost) as cost from landed join l using (invoice_line_id) join o on l.p = o.p and loaded_at = latest group by invoice_line_id),
fixed as (select invoice_line_id, arg_max(u.cost, (updated_at, update_id)) as cost from base join l using (invoice_line_id)
  join u on l.p = u.p and received_at < midnight and updated_at > latest and u.cost is not null group by invoice_line_id)
select invoice_line_id, price, coalesce(fixed.cost, base.cost) as known,
  cast(cast(price as decimal(24,6)) - cast(coalesce(fixed.cost, base.cost) as decimal(24,6)) as decimal(24,2))::double
from l left join base using (invoice_line_id) left join fixed using (invoice_line_id)
"""

SIMILAR_INVOICES_SQL = S.with_clause(_LINES) + f"""
, bills as (select upper(trim(supplier_id)) as s, upper(trim(invoice_no)) as n, min(invoice_date) as day, sum({_VALUE.format(price=S.nan_null('unit_price'))}) as v
  from lines where supplier_id is not null group by all)
select a.s, a.n, b.n, a.v::double, b.v::double, abs(a.day - b.day)::int from bills a join bills b
  on a.s = b.s and a.n < b.n and abs(a.day - b.day) <= 7 and a.v > 0 and b.v > 0 and abs(a.v - b.v) * 100 <= greatest(a.v, b.v)
"""
