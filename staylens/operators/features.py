"""Point-in-time listing features and the high-demand label.

All fact features are computed for a list of cutoff dates in one scan: each
calendar or review row is expanded only to the cutoffs whose window contains
it (a literal array filtered per row), then grouped by (listing_id,
cutoff_date). A single cutoff is the one-element case. Every window bound is a
literal, so the outer bounds reach the Parquet scan as pushed filters.

Windows, for a cutoff c:
    history  c - past <= date <= c            (91 dates for past = 90)
    recent   c - recent < date <= c           (30 dates)
    future   c < date <= c + future           (label window)
    reviews  review_date <= c                 (no lower bound)
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.cleaning import parse_bathrooms, to_boolean, to_double, to_int
from staylens.operators.market import host_listing_counts

PAST_DAYS = 90
RECENT_DAYS = 30
FUTURE_DAYS = 30
THRESHOLD = 0.30
DATASET_VERSION = "v1"


class CutoffError(ValueError):
    """A cutoff's windows do not fit inside the calendar."""


def as_date(value) -> dt.date:
    """A date from a date, datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def calendar_range(calendar: DataFrame) -> dict[str, dt.date]:
    """Least and greatest calendar dates."""
    cal = calendar.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    return {"calendar_min_date": cal["lo"], "calendar_max_date": cal["hi"]}


def date_ranges(calendar: DataFrame, review: DataFrame) -> dict[str, dt.date]:
    """Least and greatest calendar and review dates (two one-row aggregations)."""
    rev = review.agg(F.min("review_date").alias("lo"), F.max("review_date").alias("hi")).first()
    return {
        **calendar_range(calendar),
        "review_min_date": rev["lo"],
        "review_max_date": rev["hi"],
    }


def resolve_cutoff(ranges: dict[str, dt.date], past: int = PAST_DAYS, future: int = FUTURE_DAYS) -> dict[str, dt.date]:
    """Cutoff = last calendar date - future; history start = cutoff - past;
    label end = cutoff + future. Fails when history starts before the calendar."""
    cal_min, cal_max = ranges["calendar_min_date"], ranges["calendar_max_date"]
    if cal_min is None or cal_max is None:
        raise CutoffError("the calendar is empty")
    cutoff = cal_max - dt.timedelta(days=future)
    history_start = cutoff - dt.timedelta(days=past)
    if history_start < cal_min:
        raise CutoffError(
            f"history window starts {history_start} before the first calendar date {cal_min}"
        )
    return {
        **ranges,
        "cutoff_date": cutoff,
        "history_start_date": history_start,
        "label_end_date": cutoff + dt.timedelta(days=future),
    }


def check_cutoffs(
    ranges: dict[str, dt.date], cutoffs: Sequence, past: int = PAST_DAYS, future: int = FUTURE_DAYS
) -> list[dt.date]:
    """Every cutoff's history and label windows must lie inside the calendar."""
    cal_min, cal_max = ranges["calendar_min_date"], ranges["calendar_max_date"]
    out = []
    for c in cutoffs:
        c = as_date(c)
        if c - dt.timedelta(days=past) < cal_min:
            raise CutoffError(f"cutoff {c}: history starts before the first calendar date {cal_min}")
        if c + dt.timedelta(days=future) > cal_max:
            raise CutoffError(f"cutoff {c}: label window ends after the last calendar date {cal_max}")
        out.append(c)
    if not out:
        raise CutoffError("no cutoff dates given")
    return sorted(set(out))


def _cutoff_array(cutoffs: Sequence[dt.date]) -> Column:
    return F.array(*[F.lit(as_date(c)) for c in cutoffs])


def _expand_to_cutoffs(df: DataFrame, date_col: str, cutoffs: Sequence[dt.date], lo_days: int | None, hi_days: int, lo_inclusive: bool = True) -> DataFrame:
    """Rows paired with each cutoff c whose window [c - lo_days, c + hi_days] holds the row's date.

    ``lo_days`` None means no lower bound. The outer bounds over all cutoffs
    are applied first as literal filters.
    """
    cutoffs = sorted(as_date(c) for c in cutoffs)
    d = F.col(date_col)
    outer = d <= F.lit(cutoffs[-1] + dt.timedelta(days=hi_days))
    if lo_days is not None:
        first = cutoffs[0] - dt.timedelta(days=lo_days)
        outer = outer & ((d >= F.lit(first)) if lo_inclusive else (d > F.lit(first)))

    def inside(c: Column) -> Column:
        cond = d <= F.date_add(c, hi_days)
        if lo_days is not None:
            lo = F.date_sub(c, lo_days)
            cond = cond & ((d >= lo) if lo_inclusive else (d > lo))
        return cond

    if len(cutoffs) == 1:
        return df.where(outer).withColumn("cutoff_date", F.lit(cutoffs[0]))
    return df.where(outer).withColumn(
        "cutoff_date", F.explode(F.filter(_cutoff_array(cutoffs), inside))
    )


REVIEW_FEATURE_COLUMNS = [
    "total_reviews_before_cutoff",
    "unique_reviewers_before_cutoff",
    "avg_comment_len_before_cutoff",
    "max_comment_len_before_cutoff",
    "days_since_last_review",
]


def review_features(review: DataFrame, cutoffs: Sequence) -> DataFrame:
    """Per (listing, cutoff): review counts, distinct reviewers, comment lengths
    and days since the latest review, over reviews on or before the cutoff."""
    rows = _expand_to_cutoffs(
        review.select("listing_id", "review_date", "reviewer_id", "comment_len"), "review_date", cutoffs, None, 0
    )
    return rows.groupBy("listing_id", "cutoff_date").agg(
        F.count(F.lit(1)).alias("total_reviews_before_cutoff"),
        F.count_distinct("reviewer_id").alias("unique_reviewers_before_cutoff"),
        F.avg("comment_len").cast("double").alias("avg_comment_len_before_cutoff"),
        F.max("comment_len").alias("max_comment_len_before_cutoff"),
        F.datediff(F.col("cutoff_date"), F.max("review_date")).alias("days_since_last_review"),
    )


CALENDAR_FEATURE_COLUMNS = [
    "available_days_last_90d",
    "available_rate_last_90d",
    "avg_minimum_nights_calendar_last_90d",
    "avg_maximum_nights_calendar_last_90d",
    "available_days_last_30d",
    "available_rate_last_30d",
    "avg_minimum_nights_calendar_last_30d",
    "avg_maximum_nights_calendar_last_30d",
]


def calendar_window_features(
    calendar: DataFrame, cutoffs: Sequence, past: int = PAST_DAYS, recent: int = RECENT_DAYS
) -> DataFrame:
    """Per (listing, cutoff): available days and rate, and mean night limits,
    over the history window and its last ``recent`` days. Rates divide by the
    rows observed in the window; the recent rate is NULL when it has none."""
    rows = _expand_to_cutoffs(
        calendar.select("listing_id", "date", "available", "minimum_nights", "maximum_nights"),
        "date",
        cutoffs,
        past,
        0,
    )
    in_recent = F.col("date") > F.date_sub(F.col("cutoff_date"), recent)
    is_available = F.coalesce(F.col("available"), F.lit(False))
    days_all = F.count_if(is_available)
    days_recent = F.count_if(in_recent & is_available)
    n_recent = F.count_if(in_recent)
    return rows.groupBy("listing_id", "cutoff_date").agg(
        days_all.alias("available_days_last_90d"),
        (days_all / F.count(F.lit(1))).alias("available_rate_last_90d"),
        F.avg("minimum_nights").cast("double").alias("avg_minimum_nights_calendar_last_90d"),
        F.avg("maximum_nights").cast("double").alias("avg_maximum_nights_calendar_last_90d"),
        days_recent.alias("available_days_last_30d"),
        F.try_divide(days_recent.cast("double"), n_recent).alias("available_rate_last_30d"),
        F.avg(F.when(in_recent, F.col("minimum_nights"))).cast("double").alias("avg_minimum_nights_calendar_last_30d"),
        F.avg(F.when(in_recent, F.col("maximum_nights"))).cast("double").alias("avg_maximum_nights_calendar_last_30d"),
    )


def demand_labels(
    calendar: DataFrame, cutoffs: Sequence, future: int = FUTURE_DAYS, threshold: float = THRESHOLD
) -> DataFrame:
    """Per (listing, cutoff): days observed and available in (c, c + future] and
    ``high_demand_proxy`` = 1 when the available rate is at most ``threshold``."""
    rows = _expand_to_cutoffs(
        calendar.select("listing_id", "date", "available"), "date", cutoffs, 0, future, lo_inclusive=False
    )
    observed = F.count(F.lit(1))
    days = F.count_if(F.coalesce(F.col("available"), F.lit(False)))
    out = rows.groupBy("listing_id", "cutoff_date").agg(
        observed.alias("future_calendar_days_observed_30d"),
        days.alias("future_available_days_30d"),
    )
    rate = F.col("future_available_days_30d").cast("double") / F.col("future_calendar_days_observed_30d")
    return out.withColumn("future_available_rate_30d", rate).withColumn(
        "high_demand_proxy", F.when(F.col("future_available_rate_30d") <= F.lit(threshold), 1).otherwise(0)
    )


LABEL_COLUMNS = [
    "future_calendar_days_observed_30d",
    "future_available_days_30d",
    "future_available_rate_30d",
    "high_demand_proxy",
]


def calendar_labels_and_windows(
    calendar: DataFrame,
    cutoffs: Sequence,
    past: int = PAST_DAYS,
    recent: int = RECENT_DAYS,
    future: int = FUTURE_DAYS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Labels and history-window features per (listing, cutoff) from one calendar pass.

    Equal to ``demand_labels`` inner-joined with ``calendar_window_features``:
    each row is paired with the cutoffs whose span [c - past, c + future]
    holds it, and one aggregation computes the history, recent and future
    columns with conditional counts. Listings without history or without
    future rows are dropped, as the inner join would drop them.
    """
    rows = _expand_to_cutoffs(
        calendar.select("listing_id", "date", "available", "minimum_nights", "maximum_nights"),
        "date",
        cutoffs,
        past,
        future,
    )
    c, d = F.col("cutoff_date"), F.col("date")
    hist = d <= c
    fut = d > c
    rec = hist & (d > F.date_sub(c, recent))
    avail = F.coalesce(F.col("available"), F.lit(False))
    agg = rows.groupBy("listing_id", "cutoff_date").agg(
        F.count_if(fut).alias("future_calendar_days_observed_30d"),
        F.count_if(fut & avail).alias("future_available_days_30d"),
        F.count_if(hist).alias("_n_hist"),
        F.count_if(hist & avail).alias("available_days_last_90d"),
        F.avg(F.when(hist, F.col("minimum_nights"))).cast("double").alias("avg_minimum_nights_calendar_last_90d"),
        F.avg(F.when(hist, F.col("maximum_nights"))).cast("double").alias("avg_maximum_nights_calendar_last_90d"),
        F.count_if(rec).alias("_n_recent"),
        F.count_if(rec & avail).alias("available_days_last_30d"),
        F.avg(F.when(rec, F.col("minimum_nights"))).cast("double").alias("avg_minimum_nights_calendar_last_30d"),
        F.avg(F.when(rec, F.col("maximum_nights"))).cast("double").alias("avg_maximum_nights_calendar_last_30d"),
    )
    rate = F.col("future_available_days_30d").cast("double") / F.col("future_calendar_days_observed_30d")
    return (
        agg.where((F.col("_n_hist") > 0) & (F.col("future_calendar_days_observed_30d") > 0))
        .withColumn("future_available_rate_30d", rate)
        .withColumn("high_demand_proxy", F.when(rate <= F.lit(threshold), 1).otherwise(0))
        .withColumn("available_rate_last_90d", F.col("available_days_last_90d") / F.col("_n_hist"))
        .withColumn(
            "available_rate_last_30d", F.try_divide(F.col("available_days_last_30d").cast("double"), F.col("_n_recent"))
        )
        .select("listing_id", "cutoff_date", *LABEL_COLUMNS, *CALENDAR_FEATURE_COLUMNS)
    )


def label_distribution(labels: DataFrame, label: str = "high_demand_proxy") -> DataFrame:
    """Count and 0-1 share (4 places, half to even) of each label value, largest first.

    The share's denominator is summed over the per-label counts, a frame with
    one row per label value.
    """
    counts = labels.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(F.lit(0)))
    return counts.select(label, "count", F.bround(F.col("count") / total, 4).alias("percentage")).orderBy(
        F.col("count").desc(), F.col(label).asc()
    )


STATIC_COLUMNS = [
    "room_type",
    "property_type",
    "accommodates",
    "bedrooms",
    "beds",
    "bathrooms",
    "listing_price",
    "minimum_nights",
    "maximum_nights",
    "instant_bookable",
    "is_superhost",
    "neighbourhood_name",
    "host_listing_count",
]


def coerce_listing_types(listing: DataFrame) -> DataFrame:
    """Listing numbers as numbers and flags as nullable booleans; unreadable values become NULL."""
    types = {f.name: f.dataType for f in listing.schema.fields}
    return listing.select(
        "listing_id",
        to_int("accommodates", types.get("accommodates")).alias("accommodates"),
        to_double("bedrooms", types.get("bedrooms")).alias("bedrooms"),
        to_double("beds", types.get("beds")).alias("beds"),
        to_double("listing_price", types.get("listing_price")).alias("listing_price"),
        to_int("minimum_nights", types.get("minimum_nights")).alias("minimum_nights"),
        to_int("maximum_nights", types.get("maximum_nights")).alias("maximum_nights"),
        to_boolean("instant_bookable", types.get("instant_bookable")).alias("instant_bookable"),
    )


def static_listing_features(listing: DataFrame, host: DataFrame, neighbourhood: DataFrame) -> DataFrame:
    """One privacy-safe row of static features per listing.

    Host flags and host listing counts are both keyed by host_id: they are
    combined first (one row per host) and joined to listings once. No ids other
    than listing_id leave.
    """
    types = {f.name: f.dataType for f in listing.schema.fields}
    base = listing.select(
        "listing_id",
        "host_id",
        "neighbourhood_id",
        "room_type",
        "property_type",
        to_int("accommodates", types.get("accommodates")).alias("accommodates"),
        to_double("bedrooms", types.get("bedrooms")).alias("bedrooms"),
        to_double("beds", types.get("beds")).alias("beds"),
        parse_bathrooms("bathrooms_text").alias("bathrooms"),
        to_double("listing_price", types.get("listing_price")).alias("listing_price"),
        to_int("minimum_nights", types.get("minimum_nights")).alias("minimum_nights"),
        to_int("maximum_nights", types.get("maximum_nights")).alias("maximum_nights"),
        to_boolean("instant_bookable", types.get("instant_bookable")).alias("instant_bookable"),
    )
    # One row per host that has listings: its listing count and superhost flag.
    # One host may own a large share of listings; adaptive execution splits its
    # partition where the planner does not broadcast the hosts.
    hosts = host_listing_counts(listing.select("host_id")).join(host.select("host_id", "is_superhost"), "host_id", "left")
    names = neighbourhood.select("neighbourhood_id", F.col("name").alias("neighbourhood_name"))
    joined = base.join(hosts, "host_id", "left").join(names, "neighbourhood_id", "left")
    return joined.select("listing_id", *STATIC_COLUMNS)


FEATURE_COLUMNS = (
    ["listing_id", "future_calendar_days_observed_30d", "future_available_days_30d", "future_available_rate_30d", "high_demand_proxy"]
    + STATIC_COLUMNS
    + CALENDAR_FEATURE_COLUMNS
    + REVIEW_FEATURE_COLUMNS
    + ["cutoff_date", "dataset_version"]
)


def feature_table(
    listing: DataFrame,
    host: DataFrame,
    neighbourhood: DataFrame,
    calendar: DataFrame,
    review: DataFrame,
    cutoffs: Sequence,
    dataset_version: str = DATASET_VERSION,
    past: int = PAST_DAYS,
    recent: int = RECENT_DAYS,
    future: int = FUTURE_DAYS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """One labelled row per (listing, cutoff): label, static, calendar and review features.

    Labels are inner-joined with static and calendar features (listings
    without future or history rows drop out) and left-joined with review
    features; listings without reviews get counts 0, recency ``past`` and NULL
    comment lengths. Static columns ignore the cutoff.
    """
    calendar_part = calendar_labels_and_windows(calendar, cutoffs, past, recent, future, threshold)
    static = static_listing_features(listing, host, neighbourhood)
    reviews = review_features(review, cutoffs)
    return assemble_features(calendar_part, reviews, static, dataset_version, past)


def assemble_features(
    calendar_part: DataFrame, reviews: DataFrame, static: DataFrame, dataset_version: str, past: int = PAST_DAYS
) -> DataFrame:
    """Join label+calendar, review and static parts into the feature-table columns.

    Listings without reviews up to the cutoff get counts 0, recency ``past``
    and NULL comment lengths.
    """
    keys = ["listing_id", "cutoff_date"]
    joined = calendar_part.join(reviews, keys, "left").join(static, "listing_id", "inner")
    filled = joined.withColumns(
        {
            "total_reviews_before_cutoff": F.coalesce("total_reviews_before_cutoff", F.lit(0).cast("bigint")),
            "unique_reviewers_before_cutoff": F.coalesce("unique_reviewers_before_cutoff", F.lit(0).cast("bigint")),
            "days_since_last_review": F.coalesce("days_since_last_review", F.lit(past)).cast("int"),
            "dataset_version": F.lit(dataset_version),
        }
    )
    return filled.select(*FEATURE_COLUMNS)



# Equivalent SQL (DuckDB dialect) for the feature queries at their defaults,
# over tables registered under their own names. The fact features are written
# once over a table of cutoff dates, so the single-cutoff and backfill forms
# share the same text.

DERIVED_CUTOFF_CTE = "cut AS (SELECT CAST(max(date) - 30 AS DATE) AS cutoff FROM calendar_day)"

BACKFILL_CUTOFF_CTE = (
    "cut AS (SELECT CAST(c AS DATE) AS cutoff FROM (VALUES ('2026-08-03'), ('2026-08-10'), "
    "('2026-08-17'), ('2026-08-24'), ('2026-08-31')) t(c))"
)

FEATURE_CUTOFF_DATES_SQL = """
WITH cal AS (SELECT min(date) AS lo, max(date) AS hi FROM calendar_day),
     rev AS (SELECT min(review_date) AS lo, max(review_date) AS hi FROM review)
SELECT cal.lo AS calendar_min_date, cal.hi AS calendar_max_date,
       rev.lo AS review_min_date, rev.hi AS review_max_date,
       CAST(cal.hi - 30 AS DATE) AS cutoff_date,
       CAST(cal.hi - 120 AS DATE) AS history_start_date,
       CAST(cal.hi AS DATE) AS label_end_date
FROM cal, rev
"""


def _review_features_sql(cut_cte: str) -> str:
    return f"""
WITH {cut_cte}
SELECT r.listing_id, cut.cutoff AS cutoff_date,
       count(*)::BIGINT AS total_reviews_before_cutoff,
       count(DISTINCT r.reviewer_id)::BIGINT AS unique_reviewers_before_cutoff,
       avg(r.comment_len)::DOUBLE AS avg_comment_len_before_cutoff,
       max(r.comment_len)::INT AS max_comment_len_before_cutoff,
       (cut.cutoff - max(r.review_date))::INT AS days_since_last_review
FROM review r JOIN cut ON r.review_date <= cut.cutoff
GROUP BY r.listing_id, cut.cutoff
"""


def _calendar_features_sql(cut_cte: str) -> str:
    recent = "k.date > cut.cutoff - 30"
    return f"""
WITH {cut_cte}
SELECT k.listing_id, cut.cutoff AS cutoff_date,
       (count(*) FILTER (WHERE k.available))::BIGINT AS available_days_last_90d,
       (count(*) FILTER (WHERE k.available))::DOUBLE / count(*) AS available_rate_last_90d,
       avg(k.minimum_nights)::DOUBLE AS avg_minimum_nights_calendar_last_90d,
       avg(k.maximum_nights)::DOUBLE AS avg_maximum_nights_calendar_last_90d,
       (count(*) FILTER (WHERE k.available AND {recent}))::BIGINT AS available_days_last_30d,
       CASE WHEN count(*) FILTER (WHERE {recent}) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE k.available AND {recent}))::DOUBLE
                 / count(*) FILTER (WHERE {recent}) END AS available_rate_last_30d,
       (avg(k.minimum_nights) FILTER (WHERE {recent}))::DOUBLE AS avg_minimum_nights_calendar_last_30d,
       (avg(k.maximum_nights) FILTER (WHERE {recent}))::DOUBLE AS avg_maximum_nights_calendar_last_30d
FROM calendar_day k JOIN cut ON k.date BETWEEN cut.cutoff - 90 AND cut.cutoff
GROUP BY k.listing_id, cut.cutoff
"""


def _demand_labels_sql(cut_cte: str) -> str:
    return f"""
WITH {cut_cte}, agg AS (
  SELECT k.listing_id, cut.cutoff AS cutoff_date,
         count(*)::BIGINT AS future_calendar_days_observed_30d,
         (count(*) FILTER (WHERE k.available))::BIGINT AS future_available_days_30d
  FROM calendar_day k JOIN cut ON k.date > cut.cutoff AND k.date <= cut.cutoff + 30
  GROUP BY k.listing_id, cut.cutoff
)
SELECT listing_id, cutoff_date, future_calendar_days_observed_30d, future_available_days_30d,
       future_available_days_30d::DOUBLE / future_calendar_days_observed_30d AS future_available_rate_30d,
       CASE WHEN future_available_days_30d::DOUBLE / future_calendar_days_observed_30d <= 0.30::DOUBLE
            THEN 1 ELSE 0 END::INT AS high_demand_proxy
FROM agg
"""


# Bathrooms from free text: trimmed and lower-cased; half baths are 0.5;
# otherwise the first unsigned decimal number; otherwise NULL.
_BATHROOMS_SQL_EXPR = """
CASE WHEN bt IS NULL OR bt = '' THEN NULL
     WHEN bt LIKE '%half-bath%' OR bt LIKE '%half bath%' THEN 0.5
     WHEN regexp_extract(bt, '([0-9]+(\\.[0-9]+)?)', 1) = '' THEN NULL
     ELSE CAST(regexp_extract(bt, '([0-9]+(\\.[0-9]+)?)', 1) AS DOUBLE) END
"""

BATHROOMS_PARSE_SQL = f"""
SELECT listing_id, bathrooms_text, {_BATHROOMS_SQL_EXPR} AS bathrooms
FROM (SELECT *, lower(regexp_replace(bathrooms_text, '^\\s+|\\s+$', '', 'g')) AS bt FROM listing)
"""

LISTING_TYPE_COERCION_SQL = """
SELECT listing_id, accommodates,
       CASE WHEN isnan(bedrooms) THEN NULL ELSE bedrooms END AS bedrooms,
       CASE WHEN isnan(beds) THEN NULL ELSE beds END AS beds,
       CAST(listing_price AS DOUBLE) AS listing_price,
       minimum_nights, maximum_nights, instant_bookable
FROM listing
"""

STATIC_LISTING_FEATURES_SQL = f"""
WITH hc AS (SELECT host_id, count(*)::BIGINT AS host_listing_count
            FROM listing WHERE host_id IS NOT NULL GROUP BY host_id),
     l AS (SELECT *, lower(regexp_replace(bathrooms_text, '^\\s+|\\s+$', '', 'g')) AS bt FROM listing)
SELECT l.listing_id, l.room_type, l.property_type, l.accommodates,
       CASE WHEN isnan(l.bedrooms) THEN NULL ELSE l.bedrooms END AS bedrooms,
       CASE WHEN isnan(l.beds) THEN NULL ELSE l.beds END AS beds,
       {_BATHROOMS_SQL_EXPR} AS bathrooms,
       CAST(l.listing_price AS DOUBLE) AS listing_price,
       l.minimum_nights, l.maximum_nights, l.instant_bookable,
       h.is_superhost, n.name AS neighbourhood_name, hc.host_listing_count
FROM l
LEFT JOIN host h ON h.host_id = l.host_id
LEFT JOIN hc ON hc.host_id = l.host_id
LEFT JOIN neighbourhood n ON n.neighbourhood_id = l.neighbourhood_id
"""


def _feature_table_sql(cut_cte: str) -> str:
    return f"""
WITH lab AS ({_demand_labels_sql(cut_cte)}),
     cal AS ({_calendar_features_sql(cut_cte)}),
     rev AS ({_review_features_sql(cut_cte)}),
     st AS ({STATIC_LISTING_FEATURES_SQL})
SELECT lab.listing_id,
       lab.future_calendar_days_observed_30d, lab.future_available_days_30d,
       lab.future_available_rate_30d, lab.high_demand_proxy,
       st.room_type, st.property_type, st.accommodates, st.bedrooms, st.beds, st.bathrooms,
       st.listing_price, st.minimum_nights, st.maximum_nights, st.instant_bookable,
       st.is_superhost, st.neighbourhood_name, st.host_listing_count,
       cal.available_days_last_90d, cal.available_rate_last_90d,
       cal.avg_minimum_nights_calendar_last_90d, cal.avg_maximum_nights_calendar_last_90d,
       cal.available_days_last_30d, cal.available_rate_last_30d,
       cal.avg_minimum_nights_calendar_last_30d, cal.avg_maximum_nights_calendar_last_30d,
       coalesce(rev.total_reviews_before_cutoff, 0)::BIGINT AS total_reviews_before_cutoff,
       coalesce(rev.unique_reviewers_before_cutoff, 0)::BIGINT AS unique_reviewers_before_cutoff,
       rev.avg_comment_len_before_cutoff, rev.max_comment_len_before_cutoff,
       coalesce(rev.days_since_last_review, 90)::INT AS days_since_last_review,
       lab.cutoff_date, 'v1' AS dataset_version
FROM lab
JOIN st ON st.listing_id = lab.listing_id
JOIN cal ON cal.listing_id = lab.listing_id AND cal.cutoff_date = lab.cutoff_date
LEFT JOIN rev ON rev.listing_id = lab.listing_id AND rev.cutoff_date = lab.cutoff_date
"""


def _drop_cutoff(sql: str, columns: str) -> str:
    return f"SELECT {columns} FROM ({sql})"


REVIEW_FEATURES_SQL = _drop_cutoff(
    _review_features_sql(DERIVED_CUTOFF_CTE), "* EXCLUDE (cutoff_date)"
)
CALENDAR_WINDOW_FEATURES_SQL = _drop_cutoff(
    _calendar_features_sql(DERIVED_CUTOFF_CTE), "* EXCLUDE (cutoff_date)"
)
DEMAND_LABELS_SQL = _drop_cutoff(_demand_labels_sql(DERIVED_CUTOFF_CTE), "* EXCLUDE (cutoff_date)")
LABEL_DISTRIBUTION_SQL = f"""
WITH lab AS ({DEMAND_LABELS_SQL})
SELECT high_demand_proxy, count(*)::BIGINT AS count,
       round_even(count(*)::DOUBLE / (SELECT count(*) FROM lab), 4) AS percentage
FROM lab GROUP BY high_demand_proxy
ORDER BY count DESC, high_demand_proxy ASC
"""
FEATURE_TABLE_SQL = _feature_table_sql(DERIVED_CUTOFF_CTE)
MULTI_CUTOFF_FEATURE_SQL = _feature_table_sql(BACKFILL_CUTOFF_CTE)
