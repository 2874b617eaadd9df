"""The privacy-safe neighbourhood summary of the raw listings export and its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.operators.market import neighbourhood_stats

FILE_SUMMARY_COLUMNS = [
    "neighbourhood",
    "num_listings",
    "avg_price",
    "median_price",
    "avg_minimum_nights",
    "availability_365_avg",
    "total_reviews",
    "reviews_per_listing",
    "tourism_segment",
    "priority_level",
]

# Columns that must never appear in the file summary: they identify people.
FILE_SUMMARY_FORBIDDEN = ["host_name", "host_id", "reviewer_name", "reviewer_id", "listing_url", "host_url"]

UNKNOWN = "unknown"


def segment_summary(raw_listings: DataFrame, segments: DataFrame) -> DataFrame:
    """Neighbourhood statistics joined to the segment lookup by exact name.

    Aggregation happens first, so the join sees one row per neighbourhood. A
    name with two segment rows yields two rows; a missing segment or a NULL
    segment value becomes 'unknown'.
    """
    stats = neighbourhood_stats(raw_listings)
    lookup = segments.select("neighbourhood", "tourism_segment", "priority_level")
    joined = stats.join(lookup, "neighbourhood", "left")
    return joined.select(
        *FILE_SUMMARY_COLUMNS[:-2],
        F.coalesce("tourism_segment", F.lit(UNKNOWN)).alias("tourism_segment"),
        F.coalesce("priority_level", F.lit(UNKNOWN)).alias("priority_level"),
    )


_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("check_order", T.IntegerType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("first_failure", T.BooleanType()),
    ]
)


def file_summary_checks(spark: SparkSession, summary: DataFrame) -> DataFrame:
    """The seven file-summary checks, in order, with the first failure marked.

    Schema checks run on the driver; the value checks are one aggregation.
    A NULL average price or availability passes (there is nothing to judge).
    """
    cols = set(summary.columns)

    def has(c: str) -> bool:
        return c in cols

    aggs = [F.count(F.lit(1)).alias("n")]
    aggs.append(F.count_if(F.col("neighbourhood").isNull()).alias("null_nb") if has("neighbourhood") else F.lit(0).alias("null_nb"))
    aggs.append(F.count_if(~(F.col("num_listings") > 0) | F.col("num_listings").isNull()).alias("bad_num") if has("num_listings") else F.lit(0).alias("bad_num"))
    aggs.append(F.count_if(F.col("avg_price") < 0).alias("bad_price") if has("avg_price") else F.lit(0).alias("bad_price"))
    aggs.append(
        F.count_if((F.col("availability_365_avg") < 0) | (F.col("availability_365_avg") > 365)).alias("bad_av")
        if has("availability_365_avg")
        else F.lit(0).alias("bad_av")
    )
    stats = summary.agg(*aggs).first()
    results = [
        ("not_empty", stats["n"] > 0),
        ("required_columns", all(c in cols for c in FILE_SUMMARY_COLUMNS)),
        ("no_pii_columns", not any(c in cols for c in FILE_SUMMARY_FORBIDDEN)),
        ("neighbourhood_not_null", has("neighbourhood") and stats["null_nb"] == 0),
        ("num_listings_positive", has("num_listings") and stats["bad_num"] == 0),
        ("avg_price_non_negative", has("avg_price") and stats["bad_price"] == 0),
        ("availability_365_avg_in_range", has("availability_365_avg") and stats["bad_av"] == 0),
    ]
    first = next((i for i, (_, ok) in enumerate(results) if not ok), None)
    rows = [(i + 1, name, bool(ok), i == first) for i, (name, ok) in enumerate(results)]
    return spark.createDataFrame(rows, _CHECK_SCHEMA)


class SummaryCheckFailed(ValueError):
    """A file summary failed one of its checks; nothing was written."""


def raise_on_first_failure(checks: DataFrame) -> None:
    """Raise naming the first failed check, if any."""
    failed = [r["check_name"] for r in checks.where(F.col("first_failure")).collect()]
    if failed:
        raise SummaryCheckFailed(f"file summary check failed: {failed[0]}")


# Equivalent SQL (DuckDB dialect): the file summary before writing.
NEIGHBOURHOOD_FILE_SUMMARY_SQL = """
WITH s AS (
  SELECT neighbourhood,
         count(listing_id)::BIGINT AS num_listings,
         avg(price) AS avg_price,
         median(price)::DOUBLE AS median_price,
         avg(minimum_nights)::DOUBLE AS avg_minimum_nights,
         avg(availability_365)::DOUBLE AS availability_365_avg,
         coalesce(sum(number_of_reviews), 0)::BIGINT AS total_reviews,
         coalesce(sum(number_of_reviews), 0)::DOUBLE / count(listing_id) AS reviews_per_listing
  FROM raw_listings WHERE neighbourhood IS NOT NULL GROUP BY neighbourhood
)
SELECT s.*, coalesce(g.tourism_segment, 'unknown') AS tourism_segment,
       coalesce(g.priority_level, 'unknown') AS priority_level
FROM s LEFT JOIN neighbourhood_segment g ON g.neighbourhood = s.neighbourhood
"""

FILE_SUMMARY_CHECKS_SQL = f"""
WITH s AS ({NEIGHBOURHOOD_FILE_SUMMARY_SQL}),
v AS (SELECT count(*) > 0 AS c1, TRUE AS c2, TRUE AS c3,
             count(*) FILTER (WHERE neighbourhood IS NULL) = 0 AS c4,
             count(*) FILTER (WHERE NOT num_listings > 0 OR num_listings IS NULL) = 0 AS c5,
             count(*) FILTER (WHERE avg_price < 0) = 0 AS c6,
             count(*) FILTER (WHERE availability_365_avg < 0 OR availability_365_avg > 365) = 0 AS c7 FROM s),
r AS (SELECT 1 AS check_order, 'not_empty' AS check_name, c1 AS passed FROM v
      UNION ALL SELECT 2, 'required_columns', c2 FROM v UNION ALL SELECT 3, 'no_pii_columns', c3 FROM v
      UNION ALL SELECT 4, 'neighbourhood_not_null', c4 FROM v UNION ALL SELECT 5, 'num_listings_positive', c5 FROM v
      UNION ALL SELECT 6, 'avg_price_non_negative', c6 FROM v
      UNION ALL SELECT 7, 'availability_365_avg_in_range', c7 FROM v)
SELECT check_order::INT AS check_order, check_name, passed,
       coalesce(check_order = (SELECT min(check_order) FROM r WHERE NOT passed), FALSE) AS first_failure
FROM r
"""
