"""When a supplier's lateness moved to another level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions.dates import days_between
from procura.functions.keys import supplier_key
from procura.operators.current import current_orders


#: Days of all suppliers whose histories are cut together, which bounds the memory this takes.
DAYS_AT_ONCE = 1 << 15


def period_starts(count, total, squares) -> list[int]:
    """Places at which the days of one supplier are cut at the least cost, 0 included.

    The arrays hold each day's number of orders, sum of days late and sum of their squares.  A period costs the squared
    differences from its mean; a cut costs 3 times the variance times the logarithm of the number of orders.  Costs
    equal to 6 places tie: the fewest cuts win, then the earliest."""
    import numpy as np

    return np.flatnonzero(_starts(np.array([len(count)]), *(np.asarray(x) for x in (count, total, squares)))).tolist()


def _starts(days, count, total, squares):
    """Whether a period starts at each day of several suppliers, given one after the other with ``days`` days each."""
    import numpy as np

    first, starts = np.cumsum(days) - days, np.zeros(len(count), bool)
    by_length, done = np.argsort(days, kind="stable"), 0
    while done < len(days):
        # Histories of similar length share a table, from the longest down.
        longest = days[by_length[len(days) - done - 1]]
        own = by_length[max(len(days) - done - max(1, DAYS_AT_ONCE // longest), 0) : len(days) - done]
        done += len(own)
        # Each row ends with its supplier's last day; places before the first day are never looked at.
        at = np.arange(longest) - (longest - days[own])[:, None]
        there, place = at >= 0, np.maximum(at, 0) + first[own][:, None]
        starts[place[there]] = _least_cost(there, *(np.where(there, x[place], 0) for x in (count, total, squares)))[there]
    return starts


def _least_cost(there, count, total, squares):
    """Tells for each row of days where periods start at the least cost."""
    import numpy as np

    n, s, q = (np.pad(np.cumsum(x, axis=1, dtype=float), ((0, 0), (1, 0))) for x in (count, total, squares))
    rows, days = there.shape
    cut = 3 * np.maximum(q[:, -1] / n[:, -1] - (s[:, -1] / n[:, -1]) ** 2, 0) * np.log(n[:, -1])
    every, cost, cuts = np.arange(rows), np.zeros((rows, days + 1)), np.zeros((rows, days + 1), int)  # of all that starts at a day
    following = np.full((rows, days + 1), days)
    for i in range(days - 1, -1, -1):
        size = np.where(there[:, i, None], n[:, i + 1 :] - n[:, i, None], 1)
        whole = q[:, i + 1 :] - q[:, i, None] - (s[:, i + 1 :] - s[:, i, None]) ** 2 / size + cost[:, i + 1 :]
        tied = whole <= whole.min(axis=1, keepdims=True) + 5e-7
        best = i + 1 + np.where(tied, cuts[:, i + 1 :], days + 1).argmin(axis=1)
        following[:, i] = best
        cost[:, i], cuts[:, i] = whole[every, best - i - 1] + cut, cuts[every, best] + 1  # as seen by a period that ends before this day
    starts, at = np.zeros((rows, days + 1), bool), there.argmax(axis=1)
    while (at < days).any():
        starts[every, at] = True
        at = following[every, at]
    return starts[:, :days]


def _periods(batches):
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        history = batch.column("history")
        days, dates = history.value_lengths().to_numpy(), history.flatten()
        if not len(days):
            continue
        date, *sums = dates.flatten()
        orders, late, squares = (x.to_numpy() for x in sums)
        starts = np.flatnonzero(_starts(days.astype(np.int64), orders, late, squares))
        of = np.repeat(np.arange(len(days)), days)[starts]
        counted, late = np.add.reduceat(orders, starts), np.add.reduceat(late, starts)
        ends = np.append(starts[1:], len(orders)) - 1
        yield pa.RecordBatch.from_arrays(
            [batch.column("supplier_id").take(pa.array(of)), date.take(pa.array(starts)), date.take(pa.array(ends)), pa.array(counted), pa.array(late / counted)],
            names=["supplier_id", "first_po_date", "last_po_date", "order_count", "avg_days_late"],
        )


def lateness_change_points(orders: DataFrame) -> DataFrame:
    """Each supplier's order history cut into periods of steady lateness, with the mean days late of each.

    Delivered orders with all three dates count, unless they arrived before they were placed.  They are summed per
    supplier and order date first, so that a supplier's history holds one entry per day however many orders it has.  Many
    suppliers' histories are cut at once."""
    late = days_between("actual_delivery_date", "promised_delivery_date").cast("long")
    delivered = current_orders(orders).where("actual_delivery_date >= po_date").select(supplier_key("supplier_id").alias("supplier_id"), "po_date", late.alias("days"))
    days = (
        delivered.where("supplier_id is not null and days is not null")
        .groupBy("supplier_id", "po_date")
        .agg(F.count("*").alias("orders"), F.sum("days").alias("late"), F.sum(F.col("days") * F.col("days")).alias("squares"))
    )
    histories = days.groupBy("supplier_id").agg(F.sort_array(F.collect_list(F.struct("po_date", "orders", "late", "squares"))).alias("history"))
    return histories.mapInArrow(_periods, "supplier_id string, first_po_date date, last_po_date date, order_count long, avg_days_late double")
