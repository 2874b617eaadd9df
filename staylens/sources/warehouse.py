"""Declared schemas of the stored tables and a loader that applies them.

Every table is read with its declared ``StructType`` instead of an inferred
one, so a changed upstream type fails at the scan rather than deep inside a
job. Tables are stored one Parquet dataset per name below a root folder
(``<root>/<name>.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from staylens.sources.jdbc import key_ranges, read_jdbc


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRICE = T.DecimalType(12, 2)

SCHEMAS: dict[str, T.StructType] = {
    "neighbourhood": _schema(
        ("neighbourhood_id", T.IntegerType()),
        ("name", T.StringType()),
    ),
    "neighbourhood_segment": _schema(
        ("neighbourhood", T.StringType()),
        ("tourism_segment", T.StringType()),
        ("priority_level", T.StringType()),
    ),
    "host": _schema(
        ("host_id", T.LongType()),
        ("host_pseudo_id", T.StringType()),
        ("is_superhost", T.BooleanType()),
    ),
    "listing": _schema(
        ("listing_id", T.LongType()),
        ("host_id", T.LongType()),
        ("neighbourhood_id", T.IntegerType()),
        ("room_type", T.StringType()),
        ("property_type", T.StringType()),
        ("accommodates", T.IntegerType()),
        ("bedrooms", T.DoubleType()),
        ("beds", T.DoubleType()),
        ("bathrooms_text", T.StringType()),
        ("listing_price", PRICE),
        ("minimum_nights", T.IntegerType()),
        ("maximum_nights", T.IntegerType()),
        ("instant_bookable", T.BooleanType()),
        ("license", T.StringType()),
    ),
    "raw_listings": _schema(
        ("listing_id", T.LongType()),
        ("neighbourhood", T.StringType()),
        ("price", T.DoubleType()),
        ("minimum_nights", T.IntegerType()),
        ("availability_365", T.IntegerType()),
        ("number_of_reviews", T.IntegerType()),
        ("host_id", T.LongType()),
        ("host_name", T.StringType()),
    ),
    "calendar_day": _schema(
        ("listing_id", T.LongType()),
        ("date", T.DateType()),
        ("available", T.BooleanType()),
        ("price", PRICE),
        ("adjusted_price", PRICE),
        ("minimum_nights", T.IntegerType()),
        ("maximum_nights", T.IntegerType()),
    ),
    "review": _schema(
        ("review_id", T.LongType()),
        ("listing_id", T.LongType()),
        ("review_date", T.DateType()),
        ("reviewer_id", T.LongType()),
        ("reviewer_pseudo_id", T.StringType()),
        ("comment_len", T.IntegerType()),
    ),
    "score_request": _schema(
        ("request_id", T.LongType()),
        ("received_at", T.TimestampType()),
        ("body", T.StringType()),
    ),
    "experiment_run": _schema(
        ("run_id", T.StringType()),
        ("experiment_name", T.StringType()),
        ("run_name", T.StringType()),
        ("start_time", T.TimestampType()),
        ("end_time", T.TimestampType()),
        ("status", T.StringType()),
        ("model_path", T.StringType()),
    ),
    "run_metric": _schema(
        ("run_id", T.StringType()),
        ("key", T.StringType()),
        ("value", T.DoubleType()),
        ("logged_at", T.TimestampType()),
    ),
    "run_tag": _schema(
        ("run_id", T.StringType()),
        ("kind", T.StringType()),
        ("key", T.StringType()),
        ("value", T.StringType()),
    ),
}

# The five warehouse tables the feature job and the audits read, by name.
WAREHOUSE_TABLES = ("calendar_day", "host", "listing", "neighbourhood", "review")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema and column order.

    The table may be a plain Parquet dataset or one partitioned by some of
    its columns (for example the calendar by date); partition columns come
    back in their declared position. A missing table raises
    ``FileNotFoundError`` naming the path.

    A ``root`` that is a JDBC address names a database with a table of each name.
    Those are read in parallel ranges of their first id column, of about equal numbers of
    rows, with the same schema; only the columns and rows that a job asks for are fetched.
    """
    if root.startswith("jdbc:"):
        fields = SCHEMAS[name].fields
        ids = [f.name for f in fields if isinstance(f.dataType, (T.LongType, T.IntegerType)) and f.name.endswith("_id")]
        rows = read_jdbc(spark, root, name, predicates=key_ranges(spark, root, name, ids[0]) if ids else None)
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
    path = table_path(root, name)
    schema = SCHEMAS[name]
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"table {name!r} not found at {path}") from exc
        raise


class Warehouse:
    """Lazy access to the stored tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
