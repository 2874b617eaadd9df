"""Neighbourhood market summaries.

Facts are aggregated per listing before they meet the listing table (one
calendar scan, one review scan), then listings are grouped per
neighbourhood. A neighbourhood's availability is the unweighted mean of its
listings' rates: days are never pooled across listings, so a listing with a
long, repeated feed does not outweigh the others.

Medians are exact (``median`` keeps one counter per distinct value and group,
merged map-side); ``approximate_market_summary`` swaps in
``percentile_approx`` for data whose per-group distinct prices would not fit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.cleaning import available_flag

DEFAULT_AS_OF = dt.date(2026, 8, 31)
RECENT_DAYS = 30

SUMMARY_COLUMNS = [
    "neighbourhood",
    "num_listings",
    "avg_price",
    "median_price",
    "avg_minimum_nights",
    "total_reviews",
    "reviews_per_listing",
    "availability_30_rate",
    "availability_365_rate",
]


def _date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def recent_start(as_of: dt.date | str, days: int = RECENT_DAYS) -> dt.date:
    """First date of the open-ended recent window: as_of minus ``days``."""
    return _date(as_of) - dt.timedelta(days=days)


def calendar_recent(calendar: DataFrame, as_of=DEFAULT_AS_OF, days: int = RECENT_DAYS) -> DataFrame:
    """Per listing, mean price and availability over dates from as_of - days onward.

    The window has no upper bound. Every calendar row counts, repeated
    (listing, date) rows included; an unknown availability counts as not
    available and stays in the denominator. The date bound is a literal, so
    it is pushed into the Parquet scan.
    """
    return (
        calendar.where(F.col("date") >= F.lit(recent_start(as_of, days)))
        .groupBy("listing_id")
        .agg(
            F.avg(F.col("price").cast("double")).alias("avg_calendar_price_30"),
            F.avg(available_flag()).alias("availability_30_rate"),
        )
    )


def calendar_listing_stats(calendar: DataFrame, as_of=DEFAULT_AS_OF, days: int = RECENT_DAYS) -> DataFrame:
    """Per listing, the available share over all rows and over the recent window.

    Both rates come from one scan with conditional averages; the recent rate
    is NULL for a listing without recent rows.
    """
    recent = F.col("date") >= F.lit(recent_start(as_of, days))
    return calendar.groupBy("listing_id").agg(
        F.avg(available_flag()).alias("availability_365_rate"),
        F.avg(F.when(recent, available_flag())).alias("availability_30_rate"),
    )


def listing_review_counts(review: DataFrame) -> DataFrame:
    """Number of review rows per listing, all dates, repeated rows included."""
    return review.groupBy("listing_id").agg(F.count(F.lit(1)).alias("total_reviews"))


def host_listing_counts(listing: DataFrame) -> DataFrame:
    """Number of listing rows per non-null host id."""
    return (
        listing.where(F.col("host_id").isNotNull())
        .groupBy("host_id")
        .agg(F.count(F.lit(1)).alias("host_listing_count"))
    )


def _price_median(price: Column, approximate: bool, accuracy: int) -> Column:
    if approximate:
        return F.percentile_approx(price, 0.5, accuracy).cast("double")
    return F.median(price).cast("double")


def _summarise(
    listing: DataFrame,
    per_listing_rates: DataFrame,
    review_counts: DataFrame,
    rate_columns: list[str],
    approximate: bool = False,
    accuracy: int = 10_000,
) -> DataFrame:
    base = listing.select(
        "listing_id",
        F.col("neighbourhood_id").alias("neighbourhood"),
        F.col("listing_price").cast("double").alias("price"),
        "minimum_nights",
    )
    joined = base.join(per_listing_rates, "listing_id", "left").join(review_counts, "listing_id", "left")
    num = F.count(F.lit(1))
    total_reviews = F.coalesce(F.sum("total_reviews"), F.lit(0)).cast("bigint")
    aggs = [
        num.alias("num_listings"),
        F.avg("price").alias("avg_price"),
        _price_median(F.col("price"), approximate, accuracy).alias("median_price"),
        F.avg("minimum_nights").cast("double").alias("avg_minimum_nights"),
        total_reviews.alias("total_reviews"),
        (total_reviews / num).alias("reviews_per_listing"),
    ] + [F.avg(c).alias(c) for c in rate_columns]
    return joined.groupBy("neighbourhood").agg(*aggs)


def market_summary(
    listing: DataFrame,
    calendar: DataFrame,
    review: DataFrame,
    as_of=DEFAULT_AS_OF,
    approximate: bool = False,
    accuracy: int = 10_000,
) -> DataFrame:
    """Per-neighbourhood market summary (the stored summary's definition).

    One row per ``neighbourhood_id`` of listing (NULL is its own group):
    listing count, mean and median price, mean minimum nights, review totals
    and the unweighted mean of the listings' recent and all-dates availability.
    Calendar and review rows of unknown listings are ignored.
    """
    rates = calendar_listing_stats(calendar.select("listing_id", "date", "available"), as_of)
    counts = listing_review_counts(review.select("listing_id"))
    out = _summarise(
        listing,
        rates,
        counts,
        ["availability_30_rate", "availability_365_rate"],
        approximate=approximate,
        accuracy=accuracy,
    )
    return out.select(*SUMMARY_COLUMNS)


def calendar_days(calendar: DataFrame) -> DataFrame:
    """Calendar rows and available ones per listing and date."""
    return calendar.groupBy("listing_id", "date").agg(F.count(F.lit(1)).alias("days"), F.sum(available_flag()).cast("bigint").alias("available_days"))


def summary_of_totals(listing: DataFrame, totals: DataFrame, recent: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``market_summary`` from added-up facts instead of calendar and review rows.

    ``totals`` has days, available_days and total_reviews per listing over all dates;
    ``recent`` has ``calendar_days`` of the recent window at least.
    """
    share = F.try_divide(F.col("available_days").cast("double"), F.col("days"))
    in_window = recent.where(F.col("date") >= F.lit(recent_start(as_of))).groupBy("listing_id")
    recent_rates = in_window.agg(F.sum("days").alias("days"), F.sum("available_days").alias("available_days"))
    rates = totals.select("listing_id", share.alias("availability_365_rate")).join(
        recent_rates.select("listing_id", share.alias("availability_30_rate")), "listing_id", "left"
    )
    out = _summarise(listing, rates, totals.select("listing_id", "total_reviews"), ["availability_30_rate", "availability_365_rate"])
    return out.select(*SUMMARY_COLUMNS)


def approximate_market_summary(
    listing: DataFrame, calendar: DataFrame, review: DataFrame, as_of=DEFAULT_AS_OF, accuracy: int = 10_000
) -> DataFrame:
    """``market_summary`` with an approximate median price.

    ``percentile_approx`` keeps a fixed-size sketch per group instead of every
    distinct price; with the default accuracy the rank error is at most
    1/accuracy of the group size.
    """
    return market_summary(listing, calendar, review, as_of, approximate=True, accuracy=accuracy)


def baseline_summary(listing: DataFrame, calendar: DataFrame, review: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The direct summary over the recent calendar window, largest first.

    Equals ``market_summary`` on the shared columns; only the recent calendar
    rows are read (the date bound reaches the scan).
    """
    rates = calendar_recent(calendar.select("listing_id", "date", "available", "price"), as_of).select(
        "listing_id", "availability_30_rate"
    )
    counts = listing_review_counts(review.select("listing_id"))
    out = _summarise(listing, rates, counts, ["availability_30_rate"])
    return largest_first(out.select(*SUMMARY_COLUMNS[:-1]))


def largest_first(summary: DataFrame) -> DataFrame:
    """Order a summary by listing count descending, then neighbourhood (NULL last).

    The finished rows, one per neighbourhood, are moved to one partition and
    sorted there; the aggregation before them keeps all its tasks.
    """
    return summary.repartition(1).sortWithinPartitions(F.col("num_listings").desc(), F.col("neighbourhood").asc_nulls_last())


def top_neighbourhoods(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k neighbourhoods with the most listings (a top-k, planned as TakeOrderedAndProject)."""
    return summary.orderBy(F.col("num_listings").desc(), F.col("neighbourhood").asc_nulls_last()).limit(k)


def dashboard_view(summary: DataFrame) -> DataFrame:
    """The dashboard's columns of a stored summary, largest neighbourhood first."""
    return largest_first(summary.drop("avg_minimum_nights"))


def neighbourhood_stats(raw_listings: DataFrame) -> DataFrame:
    """Per-neighbourhood statistics of the raw listings export.

    Rows without a neighbourhood are dropped; names are compared exactly.
    Listing counts include repeated rows; negative prices are kept.
    """
    num = F.count("listing_id")
    total_reviews = F.coalesce(F.sum("number_of_reviews"), F.lit(0)).cast("bigint")
    return (
        raw_listings.where(F.col("neighbourhood").isNotNull())
        .groupBy("neighbourhood")
        .agg(
            num.alias("num_listings"),
            F.avg("price").alias("avg_price"),
            F.median("price").cast("double").alias("median_price"),
            F.avg("minimum_nights").cast("double").alias("avg_minimum_nights"),
            F.avg("availability_365").cast("double").alias("availability_365_avg"),
            total_reviews.alias("total_reviews"),
            F.try_divide(total_reviews, num).alias("reviews_per_listing"),
        )
    )


# Equivalent SQL (DuckDB dialect) for the summaries at the default as_of, over
# tables registered under their own names.
LISTING_REVIEW_COUNTS_SQL = """
SELECT listing_id, count(*)::BIGINT AS total_reviews FROM review GROUP BY listing_id
"""

HOST_LISTING_COUNTS_SQL = """
SELECT host_id, count(*)::BIGINT AS host_listing_count
FROM listing WHERE host_id IS NOT NULL GROUP BY host_id
"""

NEIGHBOURHOOD_STATS_SQL = """
SELECT neighbourhood,
       count(listing_id)::BIGINT AS num_listings,
       avg(price) AS avg_price,
       median(price)::DOUBLE AS median_price,
       avg(minimum_nights)::DOUBLE AS avg_minimum_nights,
       avg(availability_365)::DOUBLE AS availability_365_avg,
       coalesce(sum(number_of_reviews), 0)::BIGINT AS total_reviews,
       coalesce(sum(number_of_reviews), 0)::DOUBLE / count(listing_id) AS reviews_per_listing
FROM raw_listings
WHERE neighbourhood IS NOT NULL
GROUP BY neighbourhood
"""
