"""The full history of every order: which version was the known one, and when.

An order row is current from its ``loaded_at`` until the order's next load.
While it is current, changes from the feed apply from the moment they are
received.  Which changes apply depends on the order id and load time alone,
so their running state is built once per load and then joined to its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.operators.changes import CHANGEABLE
from procura.sources.schemas import ORDER_COLUMNS


def _timeline(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Per (po_id, loaded_at) and moment at which something is received: the changes known from then on."""
    loads = orders.select("po_id", "loaded_at").distinct()
    loads = loads.withColumn("current_to", F.lead("loaded_at").over(Window.partitionBy("po_id").orderBy("loaded_at")))
    applying = updates.dropDuplicates().join(loads, "po_id").filter(
        (F.col("updated_at") > F.col("loaded_at")) & (F.col("current_to").isNull() | (F.col("received_at") < F.col("current_to")))
    )
    key = ["po_id", "loaded_at", "current_to", "known_from"]
    points = applying.withColumn("known_from", F.greatest("received_at", "loaded_at")).select(
        *key, "updated_at", "update_id", "update_type", *CHANGEABLE
    ).unionByName(loads.withColumn("known_from", F.col("loaded_at")), allowMissingColumns=True)
    changes = points.groupBy(*key).agg(
        F.coalesce(F.bool_or(F.col("update_type") == "cancel"), F.lit(False)).alias("cancelled"),
        *[F.max(F.when(F.col(f).isNotNull(), F.struct("updated_at", "update_id", F.col(f).alias("value")))).alias(f"new_{f}") for f in CHANGEABLE],
    )
    known = Window.partitionBy("po_id", "loaded_at").orderBy("known_from").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        *key, F.max("cancelled").over(known).alias("cancelled"), *[F.max(f"new_{f}").over(known).alias(f"new_{f}") for f in CHANGEABLE]
    )


def order_history(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per order row and longest period in which it is current, not cancelled and unchanged.

    ``valid_from`` is included, ``valid_to`` is not; it is null while the period lasts.  The rows valid at a moment are
    the order table as known then."""
    rows = orders.dropDuplicates().join(_timeline(orders, updates), ["po_id", "loaded_at"])
    # The original columns tell rows with the same load time apart.
    rows = rows.withColumns({f"was_{f}": F.col(f) for f in CHANGEABLE})
    rows = rows.withColumns({f: F.coalesce(F.col(f"new_{f}.value"), F.col(f)) for f in CHANGEABLE})
    same_row = [c for c in ORDER_COLUMNS if c not in CHANGEABLE] + ["loaded_at", *[f"was_{f}" for f in CHANGEABLE]]
    in_time = Window.partitionBy(*same_row).orderBy("known_from")
    state = F.struct("cancelled", *CHANGEABLE)
    rows = rows.withColumn("before", F.lag(state).over(in_time)).filter(~F.col("before").eqNullSafe(state))
    rows = rows.withColumn("valid_to", F.coalesce(F.lead("known_from").over(in_time), F.col("current_to")))
    return rows.filter(~F.col("cancelled")).select(*ORDER_COLUMNS, F.col("known_from").alias("valid_from"), "valid_to")
