"""Point-in-time features at many cutoff dates, linear in the data.

Expanding each fact row to every cutoff whose window holds it costs
rows x cutoffs-per-window, and reviews, which have no lower bound, would be
copied to every later cutoff. Here facts are rolled up per (listing, day)
once, then running totals per listing (ordered by day) are read at *probe*
days derived from each cutoff c:

    history [c - past, c]     = P(c) - P(c - past - 1)
    recent  (c - recent, c]   = P(c) - P(c - recent)
    future  (c, c + future]   = P(c + future) - P(c)
    reviews day <= c          = P(c)

where P(d) is the running total over days <= d. Running totals from the
first row are incremental, so the work is O(fact rows + listings x
(days + cutoffs)). Each window partition holds one listing's rolled-up days
and probes: a listing whose feed repeats a day many times still has one row
per day after the roll-up, and the roll-up holds no more than its days.
Probes are made only for cutoffs whose span overlaps the listing's data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.features import (
    CALENDAR_FEATURE_COLUMNS,
    DATASET_VERSION,
    FUTURE_DAYS,
    LABEL_COLUMNS,
    PAST_DAYS,
    RECENT_DAYS,
    REVIEW_FEATURE_COLUMNS,
    THRESHOLD,
    as_date,
    assemble_features,
    static_listing_features,
)
from staylens.operators.spread import by_listing


def _zero() -> Column:
    return F.lit(0).cast("long")


def _cuts(cutoffs: Sequence) -> list[dt.date]:
    return sorted({as_date(c) for c in cutoffs})


def _probe_totals(
    facts: DataFrame,
    sums: Sequence[str],
    maxes: Sequence[tuple[str, str]],
    cutoffs: list[dt.date],
    overlaps,
    offsets: dict[str, int],
) -> DataFrame:
    """Running totals of ``facts`` (listing_id, day, ...) read at probe days.

    Each listing's span comes from a window over its own rolled-up days, and
    its probes (one per overlapping cutoff and role, at day c + offset) are
    emitted next to its first day, so probes join the timeline without a
    second scan or shuffle: both windows and the final grouping share the
    partitioning by listing_id. ``maxes`` are (column, type) pairs of running
    maxima.
    """
    per_listing = Window.partitionBy("listing_id")
    spanned = facts.withColumn("_lo", F.min("day").over(per_listing)).withColumn("_hi", F.max("day").over(per_listing))
    empty_max = [F.lit(None).cast(t).alias(c) for c, t in maxes]

    def probe_rows(c: Column) -> Column:
        return F.array(
            *[
                F.struct(
                    c.alias("cutoff_date"), F.lit(role).alias("role"), F.date_add(c, offset).alias("day"),
                    F.lit(1).alias("is_probe"), *[_zero().alias(v) for v in sums], *empty_max,
                )
                for role, offset in offsets.items()
            ]
        )

    this_row = F.struct(
        F.lit(None).cast("date").alias("cutoff_date"), F.lit(None).cast("string").alias("role"), F.col("day"),
        F.lit(0).alias("is_probe"), *[F.col(v).cast("long").alias(v) for v in sums],
        *[F.col(c).cast(t).alias(c) for c, t in maxes],
    )
    cuts = F.array(*[F.lit(c) for c in cutoffs])
    probes = F.flatten(F.transform(F.filter(cuts, overlaps), probe_rows))
    rows = F.when(F.col("day") == F.col("_lo"), F.concat(F.array(this_row), probes)).otherwise(F.array(this_row))
    timeline = spanned.select("listing_id", F.explode(rows).alias("r")).select("listing_id", "r.*")
    return _running(timeline, sums, [c for c, _ in maxes])


def _running(timeline: DataFrame, sums: Sequence[str], maxes: Sequence[str] = ()) -> DataFrame:
    """Running totals (and maxima) per listing up to each row, daily rows before probes of the same day."""
    w = Window.partitionBy("listing_id").orderBy("day", "is_probe").rowsBetween(Window.unboundedPreceding, 0)
    return timeline.select(
        "listing_id",
        "cutoff_date",
        "role",
        "is_probe",
        *[F.sum(c).over(w).alias(c) for c in sums],
        *[F.max(c).over(w).alias(c) for c in maxes],
    ).where(F.col("is_probe") == 1)


def _at(role: str, c: str) -> Column:
    return F.max(F.when(F.col("role") == role, F.col(c)))


def calendar_labels_and_windows_at(
    calendar: DataFrame,
    cutoffs: Sequence,
    past: int = PAST_DAYS,
    recent: int = RECENT_DAYS,
    future: int = FUTURE_DAYS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Labels and window features per (listing, cutoff); equal to
    ``features.calendar_labels_and_windows`` for the same cutoffs."""
    cuts = _cuts(cutoffs)
    lo, hi = cuts[0] - dt.timedelta(days=past), cuts[-1] + dt.timedelta(days=future)
    avail = F.coalesce(F.col("available"), F.lit(False))
    rows = calendar.where((F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(hi)))
    daily = (
        by_listing(rows.select("listing_id", "date", "available", "minimum_nights", "maximum_nights"))
        .groupBy("listing_id", F.col("date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(avail).alias("av"),
            F.sum("minimum_nights").cast("long").alias("smin"),
            F.count("minimum_nights").alias("nmin"),
            F.sum("maximum_nights").cast("long").alias("smax"),
            F.count("maximum_nights").alias("nmax"),
        )
    )
    values = ["n", "av", "smin", "nmin", "smax", "nmax"]

    def overlaps(c: Column) -> Column:
        return (F.date_sub(c, past) <= F.col("_hi")) & (F.date_add(c, future) >= F.col("_lo"))

    totals = _probe_totals(daily, values, [], cuts, overlaps, {"h": -past - 1, "r": -recent, "c": 0, "f": future})
    at = totals.groupBy("listing_id", "cutoff_date").agg(
        *[_at(r, v).alias(f"{r}_{v}") for r in ("h", "r", "c", "f") for v in values]
    )

    def hist(v):
        return F.col(f"c_{v}") - F.col(f"h_{v}")

    def rec(v):
        return F.col(f"c_{v}") - F.col(f"r_{v}")

    def fut(v):
        return F.col(f"f_{v}") - F.col(f"c_{v}")

    rate = fut("av").cast("double") / fut("n")
    return (
        at.where((hist("n") > 0) & (fut("n") > 0))
        .select(
            "listing_id",
            "cutoff_date",
            fut("n").alias("future_calendar_days_observed_30d"),
            fut("av").alias("future_available_days_30d"),
            rate.alias("future_available_rate_30d"),
            F.when(rate <= F.lit(threshold), 1).otherwise(0).alias("high_demand_proxy"),
            hist("av").alias("available_days_last_90d"),
            (hist("av").cast("double") / hist("n")).alias("available_rate_last_90d"),
            F.try_divide(hist("smin").cast("double"), hist("nmin")).alias("avg_minimum_nights_calendar_last_90d"),
            F.try_divide(hist("smax").cast("double"), hist("nmax")).alias("avg_maximum_nights_calendar_last_90d"),
            rec("av").alias("available_days_last_30d"),
            F.try_divide(rec("av").cast("double"), rec("n")).alias("available_rate_last_30d"),
            F.try_divide(rec("smin").cast("double"), rec("nmin")).alias("avg_minimum_nights_calendar_last_30d"),
            F.try_divide(rec("smax").cast("double"), rec("nmax")).alias("avg_maximum_nights_calendar_last_30d"),
        )
        .select("listing_id", "cutoff_date", *LABEL_COLUMNS, *CALENDAR_FEATURE_COLUMNS)
    )


def review_features_at(review: DataFrame, cutoffs: Sequence) -> DataFrame:
    """Review features per (listing, cutoff) over reviews on or before each
    cutoff; equal to ``features.review_features`` for the same cutoffs.

    Distinct reviewers are counted on the day each (listing, reviewer) pair
    first appears, so the running total at c is the distinct count up to c.
    Reviews are dealt out by listing once, which serves every step, and no task
    gets more of them as the table grows.
    """
    cuts = _cuts(cutoffs)
    rows = by_listing(
        review.where(F.col("review_date") <= F.lit(cuts[-1])).select("listing_id", F.col("review_date").alias("day"), "reviewer_id", "comment_len")
    )
    visit = F.row_number().over(Window.partitionBy("listing_id", "reviewer_id").orderBy("day"))
    # One row per (listing, day): review totals and newly seen reviewers.
    facts = rows.withColumn("visit", visit).groupBy("listing_id", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("comment_len").cast("long").alias("slen"),
        F.count("comment_len").alias("nlen"),
        F.count_if(F.col("reviewer_id").isNotNull() & (F.col("visit") == 1)).alias("new"),
        F.max("comment_len").alias("mlen"),
        F.max("day").alias("last"),
    )
    at = _probe_totals(
        facts, ["n", "slen", "nlen", "new"], [("mlen", "int"), ("last", "date")], cuts,
        lambda c: c >= F.col("_lo"), {"c": 0},
    )
    return at.select(
        "listing_id",
        "cutoff_date",
        F.col("n").alias("total_reviews_before_cutoff"),
        F.col("new").alias("unique_reviewers_before_cutoff"),
        F.try_divide(F.col("slen").cast("double"), F.col("nlen")).alias("avg_comment_len_before_cutoff"),
        F.col("mlen").alias("max_comment_len_before_cutoff"),
        F.datediff(F.col("cutoff_date"), F.col("last")).alias("days_since_last_review"),
    ).select("listing_id", "cutoff_date", *REVIEW_FEATURE_COLUMNS)


def feature_table_at(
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
    """``features.feature_table`` at many cutoffs, from running totals."""
    calendar_part = calendar_labels_and_windows_at(calendar, cutoffs, past, recent, future, threshold)
    reviews = review_features_at(review, cutoffs)
    static = static_listing_features(listing, host, neighbourhood)
    return assemble_features(calendar_part, reviews, static, dataset_version, past)
