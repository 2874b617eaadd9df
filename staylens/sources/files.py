"""File readers and writers with declared schemas and clear missing-path errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from staylens.sources.warehouse import SCHEMAS


# How tables are written as CSV and read back: quotes are doubled, text may hold line
# breaks, spaces are kept, and an unquoted empty field alone is NULL.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
CSV_READ_OPTIONS = CSV_OPTIONS | {"mode": "FAILFAST", "multiLine": True, "nullValue": "\x00", "emptyValue": ""}


def _not_found(exc: Exception) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def read_checked(spark: SparkSession, path: str, schema: T.StructType, fmt: str | None = None) -> DataFrame:
    """Read a CSV (with header) or Parquet dataset with a declared schema.

    The format follows the path's suffix unless given. A missing path raises
    ``FileNotFoundError`` naming it, instead of returning an empty result.
    """
    fmt = fmt or ("csv" if path.rstrip("/").lower().endswith(".csv") else "parquet")
    try:
        reader = spark.read.schema(schema)
        if fmt == "csv":
            return reader.options(**CSV_READ_OPTIONS).csv(path)
        return reader.parquet(path)
    except AnalysisException as exc:
        if _not_found(exc):
            raise FileNotFoundError(f"input not found: {path}") from exc
        raise


def read_raw_listings(spark: SparkSession, path: str) -> DataFrame:
    """The raw listings export, with its declared column names and types."""
    return read_checked(spark, path, SCHEMAS["raw_listings"])


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The hand-made neighbourhood segment lookup."""
    return read_checked(spark, path, SCHEMAS["neighbourhood_segment"])


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header, replacing the target folder; ``read_checked`` gives equal rows."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# Equivalent SQL (DuckDB dialect): the raw export exactly as stored.
LISTING_FILE_READ_SQL = """
SELECT listing_id, neighbourhood, price, minimum_nights, availability_365, number_of_reviews, host_id, host_name
FROM raw_listings
"""
