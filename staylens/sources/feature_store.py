"""Versioned feature datasets: Parquet and CSV copies plus side documents.

Layout below the store root, one folder per version and one below it per build::

    <root>/<version>/published           names of the complete builds, oldest to newest by name
    <root>/<version>/<build>/data.parquet        the dataset
    <root>/<version>/<build>/data.csv            the same rows as CSV with a header
    <root>/<version>/<build>/metadata.json       one JSON document
    <root>/<version>/<build>/validation_report.json
    <root>/<version>/<build>/pii_audit.csv

A build never touches the files of another. Readers get the newest published one, so
they never see a half-written version, and rows loaded before a rebuild stay readable.
A version copied from elsewhere may hold its files directly in its own folder.
Loading prefers Parquet and falls back to CSV read with the declared types, so both
copies give equal rows.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from staylens.sources.files import CSV_READ_OPTIONS, write_csv

# Declared types of every column a feature dataset may hold, in dataset order.
FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("future_calendar_days_observed_30d", T.LongType()),
        T.StructField("future_available_days_30d", T.LongType()),
        T.StructField("future_available_rate_30d", T.DoubleType()),
        T.StructField("high_demand_proxy", T.IntegerType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("accommodates", T.IntegerType()),
        T.StructField("bedrooms", T.DoubleType()),
        T.StructField("beds", T.DoubleType()),
        T.StructField("bathrooms", T.DoubleType()),
        T.StructField("listing_price", T.DoubleType()),
        T.StructField("minimum_nights", T.IntegerType()),
        T.StructField("maximum_nights", T.IntegerType()),
        T.StructField("instant_bookable", T.BooleanType()),
        T.StructField("is_superhost", T.BooleanType()),
        T.StructField("neighbourhood_name", T.StringType()),
        T.StructField("host_listing_count", T.LongType()),
        T.StructField("available_days_last_90d", T.LongType()),
        T.StructField("available_rate_last_90d", T.DoubleType()),
        T.StructField("avg_minimum_nights_calendar_last_90d", T.DoubleType()),
        T.StructField("avg_maximum_nights_calendar_last_90d", T.DoubleType()),
        T.StructField("available_days_last_30d", T.LongType()),
        T.StructField("available_rate_last_30d", T.DoubleType()),
        T.StructField("avg_minimum_nights_calendar_last_30d", T.DoubleType()),
        T.StructField("avg_maximum_nights_calendar_last_30d", T.DoubleType()),
        T.StructField("total_reviews_before_cutoff", T.LongType()),
        T.StructField("unique_reviewers_before_cutoff", T.LongType()),
        T.StructField("avg_comment_len_before_cutoff", T.DoubleType()),
        T.StructField("max_comment_len_before_cutoff", T.IntegerType()),
        T.StructField("days_since_last_review", T.IntegerType()),
        T.StructField("cutoff_date", T.DateType()),
        T.StructField("dataset_version", T.StringType()),
    ]
)


class DatasetNotFound(FileNotFoundError):
    """Neither a Parquet nor a CSV copy of the requested version exists."""


def _missing(exc: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)


class FeatureStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, version: str, name: str) -> str:
        """Where a file of a version, or of one build of it, lies."""
        return f"{self.root}/{version}/{name}"

    # ------------------------------------------------------------ writing

    def new_build(self, version: str) -> str:
        """A new folder for one build of ``version``, to be named in place of the version until it is published."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
        return f"{version}/{stamp}-{uuid.uuid4().hex[:8]}"

    def publish(self, version: str, build: str) -> None:
        """Make a complete build the one that readers of ``version`` get."""
        row = self.spark.createDataFrame([(build,)], "value string").coalesce(1)
        row.write.mode("append").text(self.path(version, "published"))

    def current(self, version: str) -> str:
        """The newest published build of ``version``, or the version's own folder when there is none."""
        try:
            newest = self.spark.read.text(self.path(version, "published")).agg(F.max("value")).first()[0]
        except AnalysisException as exc:
            if not _missing(exc):
                raise
            newest = None
        return newest or version

    def write_dataset(self, df: DataFrame, version: str) -> None:
        df.write.parquet(self.path(version, "data.parquet"))
        write_csv(df, self.path(version, "data.csv"))

    def write_document(self, doc: dict, version: str, name: str) -> None:
        text = json.dumps(doc, default=str, sort_keys=True)
        self.spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(self.path(version, name))

    def write_frame_document(self, df: DataFrame, version: str, name: str) -> None:
        """Write a small DataFrame (a report) as JSON lines."""
        df.coalesce(1).write.json(self.path(version, name))

    def write_table(self, df: DataFrame, version: str, name: str) -> None:
        write_csv(df.coalesce(1), self.path(version, name))

    def draft(self, df: DataFrame, version: str) -> DataFrame:
        """Store unchecked rows apart from the published ones and read them back."""
        path = self.path(version, "draft.parquet")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # ------------------------------------------------------------ reading

    def _csv_schema(self, version: str) -> T.StructType:
        header = self.spark.read.option("header", True).csv(self.path(version, "data.csv")).columns
        by_name = {f.name: f for f in FEATURE_SCHEMA.fields}
        return T.StructType([by_name.get(c, T.StructField(c, T.StringType())) for c in header])

    def load(self, version: str) -> DataFrame:
        """The version's rows: Parquet if present, else CSV with the declared types."""
        version, asked = self.current(version), version
        try:
            return self.spark.read.parquet(self.path(version, "data.parquet"))
        except AnalysisException as exc:
            if not _missing(exc):
                raise
        try:
            schema = self._csv_schema(version)
            return self.spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(self.path(version, "data.csv"))
        except AnalysisException as exc:
            if _missing(exc):
                raise DatasetNotFound(f"feature dataset version {asked!r} not found under {self.root}") from exc
            raise

    def exists(self, version: str) -> bool:
        """Whether the version is complete and published."""
        return bool(self.metadata(version))

    def metadata(self, version: str) -> dict:
        """The metadata document, or ``{}`` when it is missing."""
        try:
            row = self.spark.read.text(self.path(self.current(version), "metadata.json")).first()
        except AnalysisException as exc:
            if _missing(exc):
                return {}
            raise
        return json.loads(row["value"]) if row else {}
