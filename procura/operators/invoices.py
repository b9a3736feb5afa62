"""Supplier invoices against orders: which lines may be paid, and what is received, billed and paid.

Invoice lines that were sent again carry the same ``invoice_line_id`` and count
once.  Ids are compared trimmed and upper-cased; null equals nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.functions import sql_text as S
from procura.functions.keys import supplier_key
from procura.functions.numeric import nan_to_null, sum_to_double, to_decimal
from procura.operators.current import current_orders
from procura.operators.enrich import total_value_exact


def match_invoices(invoices: DataFrame, orders: DataFrame) -> DataFrame:
    """Every invoice line with its amount, the sorted reasons that hold it back, and whether it may be paid.

    missing_quantity: no quantity.  billed_again: an earlier line has the same supplier, order and invoice number.
    unknown_order: no current order has the id.  Otherwise, over the current rows of that order: not_received,
    wrong_supplier, wrong_price (none matches), and overbilled: the order's billed units up to this line, lines billed
    again left out, exceed the largest ordered quantity.

    Lines without a known order are set aside before billed units are summed, so they cannot gather in one task."""
    lines = invoices.dropDuplicates(["invoice_line_id"]).select(
        "invoice_line_id", "quantity", nan_to_null(F.col("unit_price")).alias("price"), total_value_exact("unit_price").alias("amount"),
        supplier_key("supplier_id").alias("supplier"), supplier_key("po_id").alias("po"), supplier_key("invoice_no").alias("number"),
    )
    bill = ["supplier", "po", "number"]
    complete = lines.dropna(subset=bill)
    first = complete.groupBy(*bill).agg(F.min("invoice_line_id").alias("first_line"))
    again = complete.join(first, bill).filter(F.col("invoice_line_id") > F.col("first_line")).select(
        "invoice_line_id", F.lit(True).alias("again")
    )
    lines = lines.join(again, "invoice_line_id", "left").withColumn("again", F.coalesce("again", F.lit(False)))

    upto = Window.partitionBy("po").orderBy("invoice_line_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = orders.select(supplier_key("po_id").alias("po")).distinct()
    billed = lines.join(known, "po", "left_semi").withColumn(
        "billed", F.sum(F.when(~F.col("again"), F.col("quantity"))).over(upto)
    )
    ordered = current_orders(orders).select(
        supplier_key("po_id").alias("po"), supplier_key("supplier_id").alias("o_supplier"), nan_to_null(F.col("unit_cost")).alias("o_price"),
        F.coalesce("quantity", F.lit(0)).alias("o_quantity"), F.col("actual_delivery_date").isNotNull().alias("o_received"),
    )
    facts = billed.join(ordered, "po").groupBy("invoice_line_id").agg(
        (~F.bool_or("o_received")).alias("not_received"),
        (~F.coalesce(F.bool_or(F.col("supplier") == F.col("o_supplier")), F.lit(False))).alias("wrong_supplier"),
        (~F.coalesce(F.bool_or(F.col("price") == F.col("o_price")), F.lit(False))).alias("wrong_price"),
        (~F.first("again") & (F.first("quantity") > 0) & (F.first("billed") > F.max("o_quantity"))).alias("overbilled"),
    )
    found = lines.join(facts, "invoice_line_id", "left").withColumns(
        {
            "missing_quantity": F.col("quantity").isNull(),
            "billed_again": F.col("again"),
            "unknown_order": F.col("not_received").isNull(),
        }
    )
    names = ["billed_again", "missing_quantity", "not_received", "overbilled", "unknown_order", "wrong_price", "wrong_supplier"]
    reasons = F.array_compact(F.array(*[F.when(F.col(n), F.lit(n)) for n in names]))
    return found.select("invoice_line_id", F.col("amount").cast("double"), reasons.alias("reasons"), (F.size(reasons) == 0).alias("is_payable"))


def reconcile_payments(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per supplier: value received, billed and paid, and what is still unbilled or unpaid.

    A missing supplier id is a group of its own, so every column adds up to its total over the tables."""
    received = current_orders(orders).filter(F.col("actual_delivery_date").isNotNull())
    lines = invoices.dropDuplicates(["invoice_line_id"])
    nothing = F.lit(None).cast("decimal(28,2)")
    money = received.select(
        supplier_key("supplier_id").alias("supplier_id"), total_value_exact("unit_cost").alias("received"), nothing.alias("billed"), nothing.alias("paid")
    ).unionByName(
        lines.select(
            supplier_key("supplier_id").alias("supplier_id"), nothing.alias("received"), total_value_exact("unit_price").alias("billed"),
            to_decimal(F.col("paid_amount"), 2).cast("decimal(28,2)").alias("paid"),
        )
    )
    # Suppliers with open orders only have a row too, with nothing received.
    known = current_orders(orders).select(supplier_key("supplier_id").alias("supplier_id")).distinct()
    money = money.unionByName(known, allowMissingColumns=True)
    sums = money.groupBy("supplier_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("received", "billed", "paid")])
    return sums.select(
        "supplier_id",
        sum_to_double(F.col("received")).alias("received_value"),
        sum_to_double(F.col("billed")).alias("billed_value"),
        sum_to_double(F.col("paid")).alias("paid_value"),
        sum_to_double(F.col("received") - F.col("billed")).alias("unbilled_value"),
        sum_to_double(F.col("billed") - F.col("paid")).alias("unpaid_value"),
    )


_LINES = f"""lines as (select distinct on (invoice_line_id) invoice_line_id, quantity, {S.nan_null('unit_price')} as price,
  {S.nan_null('paid_amount')} as paid, cast(cast({S.nan_null('unit_price')} as decimal(24,6)) * quantity as decimal(28,2)) as amount,
  upper(trim(supplier_id)) as s, upper(trim(po_id)) as p, upper(trim(invoice_no)) as n from invoices)"""

MATCH_INVOICES_SQL = S.with_clause(S.CURRENT, _LINES) + f"""
, marked as (select *, exists (select 1 from lines e where e.invoice_line_id < l.invoice_line_id and e.s = l.s and e.p = l.p and e.n = l.n)
   as again from lines l),
o as (select upper(trim(po_id)) as p, upper(trim(supplier_id)) as s, {S.nan_null('unit_cost')} as price, coalesce(quantity, 0) as q,
   actual_delivery_date is not null as received from current_orders),
b as (select *, sum(case when not again then quantity end) over (partition by p order by invoice_line_id) as billed,
   exists (select 1 from o where o.p = m.p) as known from marked m),
r as (select invoice_line_id, amount::double as amount, list_filter([
  case when again then 'billed_again' end, case when quantity is null then 'missing_quantity' end,
  case when known and not exists (select 1 from o where o.p = b.p and received) then 'not_received' end,
  case when known and not again and quantity > 0 and billed > (select max(q) from o where o.p = b.p) then 'overbilled' end,
  case when not known then 'unknown_order' end,
  case when known and not exists (select 1 from o where o.p = b.p and o.price = b.price) then 'wrong_price' end,
  case when known and not exists (select 1 from o where o.p = b.p and o.s = b.s) then 'wrong_supplier' end], lambda x: x is not null) as reasons
  from b)
select *, len(reasons) = 0 as is_payable from r
"""

RECONCILE_PAYMENTS_SQL = S.with_clause(S.CURRENT, S.ENRICHED, _LINES) + """
, m as (select supplier_key as s, case when actual_delivery_date is not null then value_dec end as r, 0 as b, 0 as p from enriched
  union all select s, 0, amount, cast(paid as decimal(24,2)) from lines),
t as (select s, coalesce(sum(r), 0) as r, coalesce(sum(b), 0) as b, coalesce(sum(p), 0) as p from m group by s)
select s, r::double, b::double, p::double, (r - b)::double, (b - p)::double from t
"""
