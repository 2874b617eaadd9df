"""The file job: raw listings export + segment lookup -> validated CSV summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from staylens.operators.file_summary import (
    FILE_SUMMARY_COLUMNS,
    file_summary_checks as run_checks,
    raise_on_first_failure,
    segment_summary,
)
from staylens.operators.privacy import strip_host_pii
from staylens.session import job_dir, source_key
from staylens.sources.files import read_checked, read_raw_listings, read_segments, write_csv
from staylens.sources.warehouse import table_path

# Declared schema of the written summary file.
SUMMARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("neighbourhood", T.StringType()),
        T.StructField("num_listings", T.LongType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("median_price", T.DoubleType()),
        T.StructField("avg_minimum_nights", T.DoubleType()),
        T.StructField("availability_365_avg", T.DoubleType()),
        T.StructField("total_reviews", T.LongType()),
        T.StructField("reviews_per_listing", T.DoubleType()),
        T.StructField("tourism_segment", T.StringType()),
        T.StructField("priority_level", T.StringType()),
    ]
)


def build_file_summary(spark: SparkSession, listings_path: str, segments_path: str, salt: str) -> DataFrame:
    """Read both inputs with declared schemas, strip host PII, aggregate and join segments."""
    raw = read_raw_listings(spark, listings_path)
    segments = read_segments(spark, segments_path)
    return segment_summary(strip_host_pii(raw, salt), segments)


def run_file_summary(
    spark: SparkSession, listings_path: str, segments_path: str, out_path: str, salt: str
) -> DataFrame:
    """Build, check and write the summary; returns the rows as written.

    The seven checks run before anything is written; the first failure
    raises ``SummaryCheckFailed`` and the target is left untouched. The CSV
    (with header) replaces the target folder.
    """
    summary = build_file_summary(spark, listings_path, segments_path, salt).cache()
    raise_on_first_failure(run_checks(spark, summary))
    write_csv(summary.select(*FILE_SUMMARY_COLUMNS), out_path)
    summary.unpersist()
    return read_checked(spark, out_path, SUMMARY_FILE_SCHEMA, fmt="csv")


def neighbourhood_file_summary(spark: SparkSession, root: str, salt: str) -> DataFrame:
    """The file job over the stored export and lookup, written below the shared folder."""
    return run_file_summary(
        spark,
        table_path(root, "raw_listings"),
        table_path(root, "neighbourhood_segment"),
        job_dir(spark, "file_summary", source_key(spark, root, ["raw_listings", "neighbourhood_segment"]),
                "neighbourhood_summary.csv"),
        salt,
    )


def file_summary_checks(spark: SparkSession, root: str, salt: str) -> DataFrame:
    """The seven checks on the file summary before it is written."""
    summary = build_file_summary(spark, table_path(root, "raw_listings"), table_path(root, "neighbourhood_segment"), salt)
    return run_checks(spark, summary)


def listing_file_read(spark: SparkSession, root: str) -> DataFrame:
    """The raw listings export read with its declared schema."""
    return read_raw_listings(spark, table_path(root, "raw_listings"))

