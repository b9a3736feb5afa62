"""Readers that apply the declared schema and refuse anything else.

CSV is parsed against the schema with FAILFAST, so a value that does not
parse stops the job instead of turning into null, and the header must name
exactly the declared columns.  Parquet files carry their own types; those
must equal the declared ones.  Reading is lazy: Spark prunes columns and
pushes filters into the scan of whatever the caller selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.sources import schemas

CSV_READ_OPTIONS = {
    "header": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class SchemaMismatch(ValueError):
    """The files do not have the declared columns and types."""


def _check_columns(actual: T.StructType, declared: T.StructType, what: str) -> None:
    got = [(f.name, f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if sorted(n for n, _ in got) != sorted(n for n, _ in want):
        missing = sorted({n for n, _ in want} - {n for n, _ in got})
        extra = sorted({n for n, _ in got} - {n for n, _ in want})
        raise SchemaMismatch(f"{what}: missing columns {missing}, unexpected columns {extra}")
    types = dict(got)
    wrong = [(n, types[n].simpleString(), t.simpleString()) for n, t in want if types[n] != t]
    if wrong:
        raise SchemaMismatch(f"{what}: column types differ from the declared schema {wrong}")


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               multi_line: bool = False) -> DataFrame:
    """Read ``path`` as ``fmt`` ('parquet' or 'csv') with the declared ``schema``.

    ``multi_line`` reads CSV values that hold line breaks; each file is then read whole by one task."""
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_READ_OPTIONS, multiLine=multi_line).csv(path)
    if fmt != "parquet":
        raise ValueError(f"unsupported format {fmt!r}")
    df = spark.read.parquet(path)
    _check_columns(df.schema, schema, path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def load(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One of the procurement tables from a folder holding ``<name>.<fmt>``."""
    return read_table(spark, table_path(base_dir, name, fmt), schemas.SCHEMAS[name], fmt)


def load_purchase_orders(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed purchase-order rows, every row kept, with the declared order schema."""
    return read_table(spark, path, schemas.PURCHASE_ORDERS, fmt)


class DuplicateSupplier(ValueError):
    """The supplier master repeats or omits a supplier id."""


def validate_supplier_master(master: DataFrame) -> DataFrame:
    """Stop the job when a supplier id is null or occurs twice; otherwise return ``master``.

    The check is one distributed aggregation (partial counts before the
    shuffle) that returns at most a handful of offending ids to the driver.
    """
    counts = master.groupBy("supplier_id").count()
    bad = counts.filter(F.col("supplier_id").isNull() | (F.col("count") > 1)).limit(5).collect()
    if bad:
        shown = ", ".join(f"{r['supplier_id']!r} x{r['count']}" for r in bad)
        raise DuplicateSupplier(f"supplier_master has null or repeated supplier_id: {shown}")
    return master


def load_supplier_master(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The supplier master with its declared schema; fails on repeated or null ids."""
    return validate_supplier_master(read_table(spark, path, schemas.SUPPLIER_MASTER, fmt))


# SQL statements stating what the loaders return: the tables as stored.
LOAD_PURCHASE_ORDERS_SQL = "select * from purchase_orders"
LOAD_SUPPLIER_MASTER_SQL = "select * from supplier_master"
EXPORT_SUPPLIER_MASTER_SQL = "select * from supplier_master"
