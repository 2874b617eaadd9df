"""Audit jobs over the warehouse tables below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import integrity
from staylens.operators import quality as ops
from staylens.session import run_dir
from staylens.sources.warehouse import WAREHOUSE_TABLES, Warehouse


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    w = Warehouse(spark, root)
    return {name: w.table(name) for name in WAREHOUSE_TABLES}


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the five warehouse tables."""
    return ops.table_row_counts(_tables(spark, root))


def column_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Position, name, type, nullability and NULL count of every warehouse column."""
    return ops.column_inventory(spark, _tables(spark, root))


def calendar_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row count, missing values and date range of the calendar."""
    return ops.calendar_quality_audit(Warehouse(spark, root).calendar_day)


def review_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row count, missing comment lengths and date range of the reviews."""
    return ops.review_quality_audit(Warehouse(spark, root).review)


def warehouse_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows and keys that fail each reference and uniqueness check.

    The offending keys themselves are stored below the shared job folder, for mending.
    """
    keys = integrity.offending_keys(**{"calendar" if n == "calendar_day" else n: t for n, t in _tables(spark, root).items()})
    out = run_dir(spark, "integrity")
    keys.write.partitionBy("check_name").parquet(out)
    stored = spark.read.schema(keys.schema).parquet(out)
    return integrity.integrity_summary(stored)
