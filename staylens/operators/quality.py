"""Profiling and validation operators.

Each check is a single aggregation over the data (one pass, partial
aggregation on the executors); only the one-row result reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from staylens.operators.features import FEATURE_COLUMNS, FEATURE_TABLE_SQL

# ---------------------------------------------------------------- market summary


def market_summary_checks(summary: DataFrame) -> DataFrame:
    """One row of checks on a stored market summary.

    bad_prices counts NULL or negative average prices; bad_availability counts
    rows whose recent or all-dates rate is NULL or outside [0, 1]. ``passed``
    needs rows and three zeros; ``failed_checks`` names the failures in order.
    """

    def out_of_unit(c: str):
        return F.col(c).isNull() | (F.col(c) < 0) | (F.col(c) > 1)

    counts = summary.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("neighbourhood").isNull()).alias("null_neighbourhoods"),
        F.count_if(F.col("avg_price").isNull() | (F.col("avg_price") < 0)).alias("bad_prices"),
        F.count_if(out_of_unit("availability_30_rate") | out_of_unit("availability_365_rate")).alias(
            "bad_availability"
        ),
    )
    named = F.array(
        F.when(F.col("row_count") <= 0, F.lit("row_count_gt_0")),
        F.when(F.col("null_neighbourhoods") != 0, F.lit("null_neighbourhoods_eq_0")),
        F.when(F.col("bad_prices") != 0, F.lit("bad_prices_eq_0")),
        F.when(F.col("bad_availability") != 0, F.lit("bad_availability_eq_0")),
    )
    return counts.select(
        "row_count",
        "null_neighbourhoods",
        "bad_prices",
        "bad_availability",
        (
            (F.col("row_count") > 0)
            & (F.col("null_neighbourhoods") == 0)
            & (F.col("bad_prices") == 0)
            & (F.col("bad_availability") == 0)
        ).alias("passed"),
        F.filter(named, lambda x: x.isNotNull()).alias("failed_checks"),
    )


# ---------------------------------------------------------------- source audits


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table, sorted by name."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in sorted(tables.items())
    ]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name")


def sql_type_name(dtype: T.DataType) -> str:
    """The SQL name of a column type: bigint, int, string, decimal(12,2), ..."""
    return dtype.simpleString().replace("integer", "int")


def column_inventory(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each table: position, name, SQL type, declared nullability
    and the measured NULL count (one aggregation per table)."""
    parts = []
    schema_rows = []
    for name, df in sorted(tables.items()):
        fields = df.schema.fields
        for pos, field in enumerate(fields, start=1):
            schema_rows.append((name, pos, field.name, sql_type_name(field.dataType), field.nullable))
        nulls = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f.name) for f in fields])
        stack = ", ".join(f"'{f.name}', `{f.name}`" for f in fields)
        parts.append(
            nulls.selectExpr(f"stack({len(fields)}, {stack}) AS (column_name, null_count)").select(
                F.lit(name).alias("table_name"), "column_name", F.col("null_count").cast("bigint")
            )
        )
    measured = reduce(DataFrame.unionByName, parts)
    declared = spark.createDataFrame(
        schema_rows,
        "table_name string, ordinal_position int, column_name string, data_type string, is_nullable boolean",
    )
    return declared.join(measured, ["table_name", "column_name"], "left").select(
        "table_name", "ordinal_position", "column_name", "data_type", "is_nullable", "null_count"
    )


def source_quality(df: DataFrame, null_columns: list[str], date_col: str, prefix: str) -> DataFrame:
    """Row count, NULL counts of chosen columns and the date range, in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in null_columns],
        F.min(date_col).alias(f"min_{prefix}_date"),
        F.max(date_col).alias(f"max_{prefix}_date"),
    )


def calendar_quality_audit(calendar: DataFrame) -> DataFrame:
    return source_quality(calendar, ["price", "adjusted_price", "available"], "date", "calendar")


def review_quality_audit(review: DataFrame) -> DataFrame:
    return source_quality(review, ["comment_len"], "review_date", "review")


# ---------------------------------------------------------------- feature tables


def _is_missing(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_report(df: DataFrame) -> DataFrame:
    """(column, missing_rate) for every column, highest rate first; NaN counts as missing."""
    fields = df.schema.fields
    rates = df.agg(*[F.avg(F.when(_is_missing(f), 1.0).otherwise(0.0)).alias(f.name) for f in fields])
    stack = ", ".join(f"'{f.name}', `{f.name}`" for f in fields)
    return rates.selectExpr(f"stack({len(fields)}, {stack}) AS (column, missing_rate)").orderBy(
        F.col("missing_rate").desc(), F.col("column").asc()
    )


COVERAGE_STATISTICS = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]


def coverage_summary(df: DataFrame, col: str) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of a column.

    ``percentile`` is exact with linear interpolation at position p(n - 1); it
    keeps one counter per distinct value, and day counts have few.
    """
    c = F.col(col).cast("double")
    q = F.percentile(c, [0.25, 0.5, 0.75])
    stats = df.agg(
        F.count(c).cast("double").alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"),
        q.alias("q"),
        F.max(c).alias("max"),
    ).select(
        "count", "mean", "std", "min",
        F.col("q")[0].alias("25%"), F.col("q")[1].alias("50%"), F.col("q")[2].alias("75%"),
        "max",
    )
    stack = ", ".join(f"'{s}', `{s}`" for s in COVERAGE_STATISTICS)
    return stats.selectExpr(f"stack({len(COVERAGE_STATISTICS)}, {stack}) AS (statistic, value)")


# Label and audit columns of a feature table: never model inputs, never pruned.
PROTECTED_COLUMNS = [
    "listing_id",
    "cutoff_date",
    "dataset_version",
    "future_calendar_days_observed_30d",
    "future_available_days_30d",
    "future_available_rate_30d",
    "high_demand_proxy",
]

# Columns that must never reach a published feature dataset.
FEATURE_FORBIDDEN_COLUMNS = [
    "host_id",
    "host_pseudo_id",
    "reviewer_id",
    "reviewer_pseudo_id",
    "review_id",
    "license",
    "bathrooms_text",
]

LABEL_COLUMNS = [
    "future_calendar_days_observed_30d",
    "future_available_days_30d",
    "future_available_rate_30d",
    "high_demand_proxy",
]
TARGET = "high_demand_proxy"


def column_usability(df: DataFrame, max_missing: float = 0.95, protected=PROTECTED_COLUMNS) -> DataFrame:
    """Missing rate and distinct count (NULL counted as a value) of each unprotected column.

    A column is dropped when more than ``max_missing`` of it is NULL or when it
    holds at most one distinct value. Values are counted per column before they are
    shuffled, so only distinct ones move. Without rows, rates and counts are NULL.
    """
    kinds = {f.name: f.dataType for f in df.schema.fields if f.name not in set(protected)}
    listed = df.sparkSession.createDataFrame([(c,) for c in kinds], "column_name string")
    fractional = (T.DoubleType, T.FloatType)
    text = lambda c, kind: (F.col(f"`{c}`") + F.lit(0.0) if isinstance(kind, fractional) else F.col(f"`{c}`")).cast("string")  # -0.0 equals 0.0
    cells = [F.struct(F.lit(c).alias("column_name"), text(c, kind).alias("value")) for c, kind in kinds.items()]
    cells = cells or [F.struct(F.lit("").alias("column_name"), F.lit("").alias("value"))]
    counts = df.select(F.inline(F.array(*cells))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    missing = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)) / F.sum("n")
    stats = counts.groupBy("column_name").agg(missing.alias("missing_rate"), F.count(F.lit(1)).alias("distinct_values"))
    return listed.join(stats, "column_name", "left").withColumn(
        "dropped", (F.col("missing_rate") > F.lit(max_missing)) | (F.col("distinct_values") <= 1)
    )


def unusable_columns(df: DataFrame, max_missing: float = 0.95, protected=PROTECTED_COLUMNS) -> list[str]:
    """The columns that ``column_usability`` drops, in order of name.

    Whether a column holds one value follows from its count, minimum and maximum, so
    one pass is enough and distinct values are not gathered.
    """
    cols = [c for c in df.columns if c not in set(protected)]
    parts = [part for c in cols for part in (F.count(f"`{c}`"), F.min(f"`{c}`"), F.max(f"`{c}`"))]
    total, *stats = df.agg(F.count(F.lit(1)), *parts).first()
    dropped = []
    for c, known, low, high in zip(cols, stats[0::3], stats[1::3], stats[2::3]):
        one_value = known == 0 or (known == total and low == high)
        if total and (1 - known / total > max_missing) or one_value:
            dropped.append(c)
    return sorted(dropped)


def model_input_columns(columns: list[str]) -> list[str]:
    """Model inputs of a feature table: everything but the key, label and audit columns."""
    excluded = {"listing_id", "cutoff_date", "dataset_version", *LABEL_COLUMNS}
    return [c for c in columns if c not in excluded]


def feature_table_checks(df: DataFrame) -> DataFrame:
    """Validate a pruned feature table in one aggregation plus schema checks.

    Duplicates are surplus rows over distinct (listing_id, cutoff_date); the
    target must be present, never NULL and hold exactly the values 0 and 1; no
    forbidden column may be present and no model input may start 'future_'.
    """
    cols = df.columns
    forbidden = sorted(c for c in cols if c in FEATURE_FORBIDDEN_COLUMNS)
    inputs = model_input_columns(cols)
    leakage = [c for c in inputs if c.startswith("future_")]
    has_target = TARGET in cols
    aggs = [
        (F.count(F.lit(1)) - F.count_distinct(F.struct("listing_id", "cutoff_date"))).alias(
            "duplicate_listing_cutoff_rows"
        )
    ]
    if has_target:
        aggs += [
            F.count_if(F.col(TARGET).isNull()).cast("bigint").alias("missing_target_count"),
            F.sort_array(F.collect_set(F.col(TARGET).cast("int"))).alias("target_values"),
        ]
    else:
        aggs += [
            F.lit(-1).cast("bigint").alias("missing_target_count"),
            F.array().cast("array<int>").alias("target_values"),
        ]
    stats = df.agg(*aggs)
    forbidden_lit = F.array(*[F.lit(c) for c in forbidden]).cast("array<string>")
    leakage_lit = F.array(*[F.lit(c) for c in leakage]).cast("array<string>")
    passed = (
        (F.col("duplicate_listing_cutoff_rows") == 0)
        & F.lit(has_target)
        & (F.col("missing_target_count") == 0)
        & (F.col("target_values") == F.array(F.lit(0), F.lit(1)))
        & F.lit(not forbidden and not leakage)
    )
    return stats.select(
        F.col("duplicate_listing_cutoff_rows").cast("bigint").alias("duplicate_listing_cutoff_rows"),
        "missing_target_count",
        "target_values",
        forbidden_lit.alias("present_forbidden_columns"),
        leakage_lit.alias("future_leakage_columns"),
        F.lit(len(inputs)).cast("int").alias("model_input_column_count"),
        passed.alias("passed"),
    )


# Equivalent SQL (DuckDB dialect) for the source audits.
TABLE_ROW_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'calendar_day' AS table_name, count(*)::BIGINT AS row_count FROM calendar_day
  UNION ALL SELECT 'host', count(*)::BIGINT FROM host
  UNION ALL SELECT 'listing', count(*)::BIGINT FROM listing
  UNION ALL SELECT 'neighbourhood', count(*)::BIGINT FROM neighbourhood
  UNION ALL SELECT 'review', count(*)::BIGINT FROM review
) ORDER BY table_name
"""

CALENDAR_QUALITY_AUDIT_SQL = """
SELECT count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE price IS NULL)::BIGINT AS null_price,
       count(*) FILTER (WHERE adjusted_price IS NULL)::BIGINT AS null_adjusted_price,
       count(*) FILTER (WHERE available IS NULL)::BIGINT AS null_available,
       min(date) AS min_calendar_date, max(date) AS max_calendar_date
FROM calendar_day
"""

REVIEW_QUALITY_AUDIT_SQL = """
SELECT count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE comment_len IS NULL)::BIGINT AS null_comment_len,
       min(review_date) AS min_review_date, max(review_date) AS max_review_date
FROM review
"""



# Equivalent SQL (DuckDB dialect) for the checks and profiles of the published
# feature rows (at these tables no column is pruned, so they equal the
# feature table).
_FT_SQL, _FT_COLUMNS = FEATURE_TABLE_SQL, FEATURE_COLUMNS
_DOUBLE_COLUMNS = {
    "future_available_rate_30d", "bedrooms", "beds", "bathrooms", "listing_price", "available_rate_last_90d",
    "avg_minimum_nights_calendar_last_90d", "avg_maximum_nights_calendar_last_90d", "available_rate_last_30d",
    "avg_minimum_nights_calendar_last_30d", "avg_maximum_nights_calendar_last_30d", "avg_comment_len_before_cutoff",
}


def _null_test(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _DOUBLE_COLUMNS else f"{c} IS NULL"


FEATURE_MISSING_REPORT_SQL = (
    f"WITH f AS ({_FT_SQL}) SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", avg(CASE WHEN {_null_test(c)} THEN 1.0 ELSE 0.0 END)::DOUBLE AS missing_rate FROM f"
        for c in _FT_COLUMNS
    )
    + ') ORDER BY missing_rate DESC, "column" ASC'
)

LABEL_COVERAGE_SUMMARY_SQL = f"""
WITH f AS ({_FT_SQL}),
s AS (SELECT count(x)::DOUBLE AS c, avg(x) AS m, stddev_samp(x) AS sd, min(x) AS mn,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS mx
      FROM (SELECT future_calendar_days_observed_30d::DOUBLE AS x FROM f))
SELECT 'count' AS statistic, c AS value FROM s UNION ALL SELECT 'mean', m FROM s
UNION ALL SELECT 'std', sd FROM s UNION ALL SELECT 'min', mn FROM s
UNION ALL SELECT '25%', q1 FROM s UNION ALL SELECT '50%', q2 FROM s
UNION ALL SELECT '75%', q3 FROM s UNION ALL SELECT 'max', mx FROM s
"""

UNUSABLE_COLUMN_DROP_SQL = f"WITH f AS ({_FT_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
       avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS missing_rate,
       (count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values,
       avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) > 0.95
         OR count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) <= 1 AS dropped
FROM f"""
    for c in _FT_COLUMNS
    if c not in PROTECTED_COLUMNS
)

FEATURE_TABLE_CHECKS_SQL = f"""
WITH f AS ({_FT_SQL}),
s AS (SELECT (count(*) - count(DISTINCT (listing_id, cutoff_date)))::BIGINT AS d,
             count(*) FILTER (WHERE high_demand_proxy IS NULL)::BIGINT AS m,
             list_sort(list(DISTINCT high_demand_proxy) FILTER (WHERE high_demand_proxy IS NOT NULL)) AS t
      FROM f)
SELECT d AS duplicate_listing_cutoff_rows, m AS missing_target_count, t AS target_values,
       []::VARCHAR[] AS present_forbidden_columns, []::VARCHAR[] AS future_leakage_columns,
       26 AS model_input_column_count, d = 0 AND m = 0 AND t = [0, 1] AS passed
FROM s
"""


def _column_inventory_sql() -> str:
    from staylens.sources.warehouse import SCHEMAS, WAREHOUSE_TABLES

    counts = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
        f"count(*) FILTER (WHERE {f.name} IS NULL)::BIGINT AS null_count FROM {t}"
        for t in WAREHOUSE_TABLES
        for f in SCHEMAS[t].fields
    )
    tables = ", ".join(f"'{t}'" for t in WAREHOUSE_TABLES)
    return f"""
WITH i AS (SELECT table_name, ordinal_position, column_name, lower(data_type) AS t, is_nullable
           FROM information_schema.columns WHERE table_name IN ({tables})),
n AS ({counts})
SELECT i.table_name, i.ordinal_position::INT AS ordinal_position, i.column_name,
       CASE i.t WHEN 'integer' THEN 'int' WHEN 'varchar' THEN 'string' ELSE i.t END AS data_type,
       i.is_nullable = 'YES' AS is_nullable, n.null_count
FROM i JOIN n USING (table_name, column_name)
"""


# Equivalent SQL (DuckDB dialect): the column profile from the catalog and counts.
COLUMN_INVENTORY_SQL = _column_inventory_sql()
