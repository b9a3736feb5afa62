"""Quality-rule violation counts over streaming order rows.

Rows are deduplicated across batches (identical re-sends count once; every
version counts), then each batch's rule violations are written under the
batch id.  The running totals are the sum over all batch files; a replayed
batch overwrites its own file with the same counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.operators.quality import DEFAULT_RULES, rule_predicates, violations
from procura.streaming.common import read_batches, read_order_stream, run_available, store_new_rows

COUNTS = T.StructType([T.StructField("rule", T.StringType()), T.StructField("violations", T.LongType())])


def batch_violations(rows: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """(rule, violations) for one batch of rows."""
    preds = rule_predicates()
    counts = rows.agg(*[violations(preds[r]).alias(r) for r in rules])
    return counts.unpivot([], list(rules), "rule", "violations")


def monitor_quality(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files: int | None = None,
):
    """Processes every order file now in ``landing_dir``, adding its violation counts, and stops."""
    rows = read_order_stream(spark, landing_dir, max_files)

    def count(batch: DataFrame, batch_id: int) -> None:
        new = store_new_rows(batch, batch_id, f"{out_dir}/rows")
        batch_violations(new).write.mode("overwrite").parquet(f"{out_dir}/violations/batch={int(batch_id)}")

    query = (
        rows.writeStream.foreachBatch(count)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    return run_available(query)


def violation_totals(spark: SparkSession, out_dir: str, rules=DEFAULT_RULES) -> DataFrame:
    """One row per rule: violations summed over every processed batch."""
    all_rules = spark.createDataFrame([(r,) for r in rules], "rule string")
    written = read_batches(spark, f"{out_dir}/violations", COUNTS)
    counts = written.groupBy("rule").agg(F.sum("violations").alias("violations"))
    return all_rules.join(counts, "rule", "left").select(
        "rule", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")
    )
