"""Build, prune, validate and publish the versioned feature dataset.

Chain: cutoff dates -> feature table (checkpointed once) -> usability of each
column -> prune -> checks (fail without writing) -> Parquet and CSV copies ->
metadata, validation report and PII audit. Downstream jobs read the published
version through ``published_features``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.operators import features as fops
from staylens.operators import quality as qops
from staylens.operators.privacy import pii_audit
from staylens.plans.features import feature_table
from staylens.session import job_dir, run_dir, source_key
from staylens.sources.feature_store import FeatureStore
from staylens.sources.warehouse import Warehouse

MAX_MISSING = 0.95
SOURCE_TABLES = ["listing", "host", "neighbourhood", "calendar_day", "review"]
TARGET_RULE = {
    "name": "high_demand_proxy",
    "definition": "1 when future_available_rate_30d <= threshold, else 0",
    "window": "calendar dates after the cutoff, up to cutoff + future days",
}


# Declared schema of the validation report document.
VALIDATION_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("duplicate_listing_cutoff_rows", T.LongType()),
        T.StructField("missing_target_count", T.LongType()),
        T.StructField("target_values", T.ArrayType(T.IntegerType())),
        T.StructField("present_forbidden_columns", T.ArrayType(T.StringType())),
        T.StructField("future_leakage_columns", T.ArrayType(T.StringType())),
        T.StructField(
            "missing_report",
            T.ArrayType(
                T.StructType([T.StructField("column", T.StringType()), T.StructField("missing_rate", T.DoubleType())])
            ),
        ),
        T.StructField(
            "label_distribution",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("high_demand_proxy", T.IntegerType()),
                        T.StructField("count", T.LongType()),
                        T.StructField("percentage", T.DoubleType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "calendar_coverage_summary",
            T.ArrayType(T.StructType([T.StructField("statistic", T.StringType()), T.StructField("value", T.DoubleType())])),
        ),
    ]
)


class FeatureChecksFailed(ValueError):
    """The pruned feature table failed its checks; nothing was written."""


def store_for(spark: SparkSession, root: str, store_root: str | None = None) -> FeatureStore:
    """The feature store of datasets built from the tables below ``root``."""
    if store_root is None:
        key = source_key(spark, root, SOURCE_TABLES)
        store_root = job_dir(spark, "features", key)
    return FeatureStore(spark, store_root)


def build_feature_dataset(
    spark: SparkSession,
    root: str,
    dataset_version: str = fops.DATASET_VERSION,
    past: int = fops.PAST_DAYS,
    future: int = fops.FUTURE_DAYS,
    threshold: float = fops.THRESHOLD,
    max_missing: float = MAX_MISSING,
    store_root: str | None = None,
) -> DataFrame:
    """Build and publish one version; returns the published rows.

    The feature table is written once, as the build's draft, which usability
    statistics, checks and the published copies read. Each build has a new folder, so
    rows of earlier ones stay readable, and readers see it only when it is complete.
    """
    w = Warehouse(spark, root)
    dates = fops.resolve_cutoff(fops.date_ranges(w.calendar_day, w.review), past, future)
    cutoff = dates["cutoff_date"]
    table = fops.feature_table(
        w.listing, w.host, w.neighbourhood, w.calendar_day, w.review, [cutoff], dataset_version,
        past=past, future=future, threshold=threshold,
    )
    store = store_for(spark, root, store_root)
    build = store.new_build(dataset_version)
    table = store.draft(table, build)
    dropped = qops.unusable_columns(table, max_missing)
    pruned = table.drop(*dropped)
    checks = qops.feature_table_checks(pruned).first()
    if not checks["passed"]:
        raise FeatureChecksFailed(f"feature table checks failed: {checks.asDict()}")

    store.write_dataset(pruned, build)
    published = store.load(build)

    labels = fops.demand_labels(w.calendar_day, [cutoff], future, threshold)
    report = validation_report(published, labels)
    store.write_frame_document(report, build, "validation_report.json")
    store.write_table(pii_audit(spark, published.columns), build, "pii_audit.csv")
    counts = published.agg(F.count(F.lit(1)).alias("n")).first()
    store.write_document(
        {
            "dataset_version": dataset_version,
            "created_at": dt.datetime.now(dt.timezone.utc).isoformat(),
            "cutoff_date": cutoff,
            "history_start_date": dates["history_start_date"],
            "label_end_date": dates["label_end_date"],
            "calendar_range": [dates["calendar_min_date"], dates["calendar_max_date"]],
            "review_range": [dates["review_min_date"], dates["review_max_date"]],
            "windows": {"past_days": past, "recent_days": fops.RECENT_DAYS, "future_days": future},
            "threshold": threshold,
            "source_tables": SOURCE_TABLES,
            "target": {**TARGET_RULE, "threshold": threshold},
            "forbidden_columns": qops.FEATURE_FORBIDDEN_COLUMNS,
            "dropped_columns": dropped,
            "row_count": counts["n"],
            "column_count": len(published.columns),
            "model_input_count": len(qops.model_input_columns(published.columns)),
            "columns": published.columns,
        },
        build,
        "metadata.json",
    )
    store.publish(dataset_version, build)
    return published


def validation_report(dataset: DataFrame, labels: DataFrame) -> DataFrame:
    """One row: checks, missing rates, label balance (before joins) and label coverage.

    Each part is a small aggregate (one row per column, label value or
    statistic), gathered on the driver and assembled into one document row.
    """
    spark = dataset.sparkSession
    checks = qops.feature_table_checks(dataset).first()
    missing = [(r["column"], r["missing_rate"]) for r in qops.missing_report(dataset).collect()]
    dist = [
        (r["high_demand_proxy"], r["count"], r["percentage"])
        for r in fops.label_distribution(labels.drop("cutoff_date")).collect()
    ]
    coverage = {r["statistic"]: r["value"] for r in qops.coverage_summary(dataset, "future_calendar_days_observed_30d").collect()}
    row = (
        checks["duplicate_listing_cutoff_rows"],
        checks["missing_target_count"],
        checks["target_values"],
        checks["present_forbidden_columns"],
        checks["future_leakage_columns"],
        missing,
        dist,
        [(s, coverage.get(s)) for s in qops.COVERAGE_STATISTICS],
    )
    return spark.createDataFrame([row], VALIDATION_REPORT_SCHEMA)


def published_features(
    spark: SparkSession, root: str, dataset_version: str = fops.DATASET_VERSION, store_root: str | None = None
) -> DataFrame:
    """The published version built from ``root``; built first if it is missing."""
    store = store_for(spark, root, store_root)
    if store.exists(dataset_version):
        return store.load(dataset_version)
    return build_feature_dataset(spark, root, dataset_version, store_root=store_root)


# ---------------------------------------------------------------- query forms


def availability_feature_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish version 'v1' and return its rows."""
    return build_feature_dataset(spark, root)


def feature_dataset_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the published 'v1' dataset (Parquet, else CSV with declared types)."""
    published_features(spark, root)
    return store_for(spark, root).load(fops.DATASET_VERSION)


def unusable_column_drop(spark: SparkSession, root: str) -> DataFrame:
    """Missing rate, distinct count and drop decision of each feature column."""
    return qops.column_usability(feature_table(spark, root), MAX_MISSING)


def pruned_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The feature table without its unusable columns, stored once for all who read it."""
    store = FeatureStore(spark, run_dir(spark, "pruned_features"))
    table = store.draft(feature_table(spark, root), fops.DATASET_VERSION)
    return table.drop(*qops.unusable_columns(table, MAX_MISSING))


def feature_table_checks(spark: SparkSession, root: str) -> DataFrame:
    """The checks on the pruned feature table."""
    return qops.feature_table_checks(pruned_feature_table(spark, root))


def feature_missing_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing rate of every column of the published dataset, highest first."""
    return qops.missing_report(published_features(spark, root))


def label_coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of observed future days per labelled listing."""
    return qops.coverage_summary(published_features(spark, root), "future_calendar_days_observed_30d")


def feature_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """The validation report published with version 'v1'."""
    published_features(spark, root)
    store = store_for(spark, root)
    return spark.read.schema(VALIDATION_REPORT_SCHEMA).json(store.path(store.current(fops.DATASET_VERSION), "validation_report.json"))


def pii_audit_report(spark: SparkSession, root: str) -> DataFrame:
    """The PII audit of the published dataset."""
    return pii_audit(spark, published_features(spark, root).columns)
