"""Global running totals and ranks without gathering rows in one task.

A window with ``orderBy`` but no ``partitionBy`` moves every row to a single
partition.  Here rows are range-partitioned on the sort key instead: each
partition computes its local running values, a tiny table of per-partition
totals (one row per partition) is turned into offsets, and the offsets are
broadcast back.  Range partitioning never splits equal keys, so ranks with
ties stay exact.  The broadcast side has one row per partition.
Building the result runs one job, which writes the range-partitioned rows to
the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def materialise(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the checkpoint folder; later reads use the written copy.

    The rows are cached while the checkpoint is written, so they are computed
    once, and the cache is dropped afterwards: the written copy survives the
    loss of an executor, the cache would not."""
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def with_global_order(
    df: DataFrame,
    order: list[Column],
    running_sums: dict[str, Column] | None = None,
    max_before: dict[str, Column] | None = None,
    row_number: str | None = None,
    rank_order: list[Column] | None = None,
    rank: str | None = None,
) -> DataFrame:
    """Adds global running values over ``order``.

    running_sums: name -> column summed over all rows up to and including this one.
    max_before:   name -> column maxed over all rows strictly before this one.
    row_number:   name of the 1-based position in ``order``.
    rank:         name of 1 + number of rows strictly before in ``rank_order``
                  (a prefix of ``order``), i.e. SQL ``rank()``.
    """
    running_sums = running_sums or {}
    max_before = max_before or {}
    # Equal rank keys must share a partition, so ranks partition on their own key.
    split_on = rank_order if (rank and rank_order) else order
    # Range bounds come from a sample whose rows depend on arrival order, so the
    # partition ids are materialised once (a reliable checkpoint in the shared
    # checkpoint folder) and both the local pass and the totals read the same copy.
    # Without a fixed number, adaptive execution joins neighbouring small ranges,
    # so a small table ends in a few partitions whatever the shuffle setting is.
    # Writing the checkpoint reads the shuffle files again, not the input, so no cache is needed.
    ranged = df.repartitionByRange(*split_on).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)

    local = Window.partitionBy("_pid").orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    cols = {}
    for name, c in running_sums.items():
        cols[f"_ls_{name}"] = F.sum(c).over(upto)
    for name, c in max_before.items():
        cols[f"_lm_{name}"] = F.max(c).over(before)
    if row_number:
        cols["_l_rn"] = F.row_number().over(local)
    if rank:
        cols["_l_rank"] = F.rank().over(Window.partitionBy("_pid").orderBy(*(rank_order or order)))
    with_local = ranged.withColumns(cols) if cols else ranged

    totals = ranged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_cnt"),
        *[F.sum(c).alias(f"_ts_{name}") for name, c in running_sums.items()],
        *[F.max(c).alias(f"_tm_{name}") for name, c in max_before.items()],
    )
    prev = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_cnt").over(prev), F.lit(0)).alias("_off_cnt"),
        *[F.sum(f"_ts_{name}").over(prev).alias(f"_os_{name}") for name in running_sums],
        *[F.max(f"_tm_{name}").over(prev).alias(f"_om_{name}") for name in max_before],
    )
    joined = with_local.join(F.broadcast(offsets), "_pid")
    out = {}
    for name in running_sums:
        out[name] = F.col(f"_ls_{name}") + F.coalesce(F.col(f"_os_{name}"), F.lit(0))
    for name in max_before:
        out[name] = F.greatest(F.col(f"_lm_{name}"), F.col(f"_om_{name}"))
    if row_number:
        out[row_number] = F.col("_l_rn") + F.col("_off_cnt")
    if rank:
        out[rank] = F.col("_l_rank") + F.col("_off_cnt")
    result = joined.withColumns(out)
    return result.drop(*[c for c in result.columns if c not in df.columns and c not in out])
