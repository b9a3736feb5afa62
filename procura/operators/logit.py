"""Late-delivery risk model: unpenalised logistic regression fitted by Newton's method.

Every feature is discrete (flag, month multiplier, whole lead days,
category), so training rows are first grouped by feature vector into
(trials, late) counts.  That table is bounded by the number of distinct
feature vectors, not by the number of orders.  Each Newton step is then one
Spark aggregate of the gradient and the Hessian (7 + 28 sums) over it; only
those sums reach the driver, which solves the 7 x 7 system.
"""

from __future__ import annotations


import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.functions.keys import category_key, supplier_key
from procura.operators.current import current_orders
from procura.operators.joins import bounded_broadcast
from procura.operators.ordering import with_global_order


FEATURES = ["intercept", "underperformer", "multiplier", "lead_days", "electronics", "packaging", "mro_supplies"]
# Category keys with their own indicator; raw materials is the baseline.
CATEGORY_INDICATORS = {"electronics": "electronics", "packaging": "packaging", "mro_supplies": "mro supplies"}
# Grouped training rows per partition during the Newton steps.
GROUPED_ROWS_PER_PARTITION = 500_000


def model_rows(orders: DataFrame, master: DataFrame, seasons: DataFrame, rules: DataFrame) -> DataFrame:
    """Current orders with a known supplier and category, po_date and promised date, and their features."""
    cur = current_orders(orders)
    flags = master.select(F.col("supplier_id").alias("_key"), F.col("is_underperformer").alias("_flag"), "base_on_time_rate")
    cats = rules.select(category_key("category").alias("_cat")).distinct()
    months = seasons.select(F.col("month").alias("_month"), F.col("delay_multiplier").alias("multiplier"))
    j = cur.withColumn("_key", supplier_key("supplier_id")).join(flags, "_key", "inner")
    j = j.withColumn("_cat", category_key("category")).join(bounded_broadcast(cats), "_cat", "inner")
    j = j.withColumn("_month", F.month("po_date")).join(bounded_broadcast(months), "_month", "inner")
    j = j.filter(F.col("po_date").isNotNull() & F.col("promised_delivery_date").isNotNull())
    feats = {
        "intercept": F.lit(1.0),
        "underperformer": F.col("_flag").cast("double"),
        "multiplier": F.col("multiplier").cast("double"),
        "lead_days": F.datediff("promised_delivery_date", "po_date").cast("double"),
    }
    for name, key in CATEGORY_INDICATORS.items():
        feats[name] = (F.col("_cat") == F.lit(key)).cast("double")
    return j.withColumns(feats)


def _eta(beta) -> Column:
    eta = F.lit(0.0)
    for name, b in zip(FEATURES, beta):
        eta = eta + F.lit(float(b)) * F.col(name)
    return eta


def fit_logit(grouped: DataFrame, max_iter: int = 100, tol: float = 1e-10) -> np.ndarray:
    """Newton-Raphson on grouped (features, n, k) rows; returns the coefficient vector."""
    k = len(FEATURES)
    beta = np.zeros(k)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    for it in range(max_iter):
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-_eta(beta)))
        resid = F.col("k") - F.col("n") * p
        weight = F.col("n") * p * (F.lit(1.0) - p)
        sums = grouped.agg(
            *[F.sum(resid * F.col(f)).alias(f"g{i}") for i, f in enumerate(FEATURES)],
            *[F.sum(weight * F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"h{i}_{j}") for i, j in pairs],
        ).first()
        grad = np.array([sums[f"g{i}"] or 0.0 for i in range(k)])
        hess = np.zeros((k, k))
        for i, j in pairs:
            hess[i, j] = hess[j, i] = sums[f"h{i}_{j}"] or 0.0
        step = np.linalg.lstsq(hess, grad, rcond=None)[0]
        beta = beta + step
        if np.max(np.abs(step)) < tol:
            return beta
    raise RuntimeError(f"the logistic regression did not converge in {max_iter} Newton steps")


def grouped_training_rows(rows: DataFrame) -> DataFrame:
    labelled = rows.filter(F.col("actual_delivery_date").isNotNull()).withColumn(
        "_late", (F.col("actual_delivery_date") > F.col("promised_delivery_date")).cast("double")
    )
    return labelled.groupBy(*FEATURES).agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("_late").alias("k"))


def late_delivery_logit(orders: DataFrame, master: DataFrame, seasons: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per feature with its fitted coefficient."""
    beta = _fit(model_rows(orders, master, seasons, rules))
    spark = orders.sparkSession
    return spark.createDataFrame([(f, float(b)) for f, b in zip(FEATURES, beta)], "feature string, coefficient double")


def _fit(rows: DataFrame) -> np.ndarray:
    grouped = grouped_training_rows(rows).persist(StorageLevel.MEMORY_AND_DISK)
    compact = None
    try:
        # The grouped table holds one row per distinct feature vector, a few
        # thousand rows however many orders there are.  Each Newton step is a
        # job over it, so it is packed into as few partitions as its size needs
        # and the per-step task overhead stays constant.
        parts = max(1, -(-grouped.count() // GROUPED_ROWS_PER_PARTITION))
        compact = grouped.coalesce(parts).persist(StorageLevel.MEMORY_AND_DISK)
        return fit_logit(compact)
    finally:
        if compact is not None:
            compact.unpersist()
        grouped.unpersist()


def late_delivery_scores(orders: DataFrame, master: DataFrame, seasons: DataFrame, rules: DataFrame) -> DataFrame:
    """Open orders that meet the model's conditions, with their fitted probability of arriving late."""
    rows = model_rows(orders, master, seasons, rules)
    beta = _fit(rows)
    return rows.filter(F.col("actual_delivery_date").isNull()).select("po_id", "loaded_at", (F.lit(1.0) / (F.lit(1.0) + F.exp(-_eta(beta)))).alias("p_late"))


def late_delivery_backtest(
    orders: DataFrame, master: DataFrame, seasons: DataFrame, rules: DataFrame, split: str = "2024-01-01"
) -> DataFrame:
    """How well the fitted model and the rule-based score tell late deliveries apart on orders from ``split`` on.

    The model is fitted on delivered orders before ``split``.  Per score: rows judged, auc (the share of late and
    not-late pairs ranked rightly, ties counting half; null without both kinds) and brier (mean squared error).  Rows
    are first counted per probability, so the ranking is over distinct scores, not over orders."""
    before = F.col("po_date") < F.lit(split).cast("date")
    rows = model_rows(orders, master, seasons, rules)
    beta = _fit(rows.filter(before))
    late = (F.col("actual_delivery_date") > F.col("promised_delivery_date")).cast("bigint")
    tested = rows.filter(~before & F.col("actual_delivery_date").isNotNull())
    on_time = F.least(F.lit(1.0), F.col("base_on_time_rate") / F.col("multiplier"))
    scores = {"logit": F.lit(1.0) / (F.lit(1.0) + F.exp(-_eta(beta))), "rules": F.lit(0.4) + F.lit(0.6) * (F.lit(1.0) - on_time)}
    # Rounding keeps equal scores equal when they were reached through different divisions.
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.round(p, 12).alias("p")) for m, p in scores.items()]))
    counts = tested.select(each.alias("s"), late.alias("late")).groupBy("s.model", "s.p").agg(
        F.count(F.lit(1)).alias("n"), F.sum("late").alias("late")
    )
    timely = F.col("n") - F.col("late")
    ranked = with_global_order(counts, [F.col("model"), F.col("p")], running_sums={"upto": timely})
    ranked = ranked.withColumn("timely", timely)
    # ``upto`` runs on over the models; what the models before have is taken off again.
    right = F.sum(F.col("late") * (F.col("upto") - F.col("timely") / 2))
    offset = F.min(F.col("upto") - F.col("timely"))
    pairs = F.sum("late") * F.sum("timely").cast("double")
    error = F.col("late") * F.pow(F.lit(1.0) - F.col("p"), F.lit(2)) + F.col("timely") * F.pow("p", F.lit(2))
    return ranked.groupBy("model").agg(
        F.sum("n").alias("test_rows"),
        F.when(pairs > 0, (right - offset * F.sum("late")) / pairs).alias("auc"),
        (F.sum(error) / F.sum("n")).alias("brier"),
    )
