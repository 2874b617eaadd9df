"""Runs of unavailable days, and how fast open listings fill up.

A listing is open on a date when one of its calendar rows for it is available, and closed
when it has rows for the date and none is. So repeated and re-sent rows change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.features import FEATURE_CUTOFF_DATES_SQL
from staylens.operators.spread import by_listing

CURVE_DAYS = 30


def open_days(calendar: DataFrame) -> DataFrame:
    """One row per listing and date with calendar rows: listing_id, date, open."""
    return calendar.groupBy("listing_id", "date").agg(F.coalesce(F.bool_or("available"), F.lit(False)).alias("open"))


def occupancy_spells(calendar: DataFrame) -> DataFrame:
    """Each unbroken run of closed dates of a listing: start_date, end_date, days, complete.

    An open date or a date without rows ends a run. ``complete`` is false when there are
    no rows for the day before or after, so that the real run may be longer.
    """
    by_date = Window.partitionBy("listing_id").orderBy("date")
    follows = F.coalesce(F.lag("date").over(by_date) == F.date_sub("date", 1), F.lit(False))
    goes_on = F.coalesce(F.lead("date").over(by_date) == F.date_add("date", 1), F.lit(False))
    place = F.count_if(~F.col("open")).over(by_date.rowsBetween(Window.unboundedPreceding, 0)).cast("int")  # among closed dates
    days = open_days(by_listing(calendar.select("listing_id", "date", "available"))).withColumns({"follows": follows, "goes_on": goes_on, "run": F.date_sub("date", place)})
    return (
        days.where(~F.col("open"))
        .groupBy("listing_id", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("days"),
            (F.min_by("follows", "date") & F.max_by("goes_on", "date")).alias("complete"),
        )
        .drop("run")
    )


def booking_curve(listing: DataFrame, calendar: DataFrame, cutoff: dt.date, days: int = CURVE_DAYS) -> DataFrame:
    """Per neighbourhood, the share of open listings still without a closed day after each day (product-limit estimate).

    Followed are the listings open on ``cutoff``. A listing is at risk on each day up to
    its first closed day; one that lacks rows for a day leaves uncounted before it.
    """
    day = F.datediff("date", F.lit(cutoff))
    span = calendar.where(F.col("date").between(F.lit(cutoff), F.lit(cutoff + dt.timedelta(days=days))))
    seen = open_days(span).groupBy("listing_id").agg(
        F.bool_or((day == 0) & F.col("open")).alias("followed"),
        F.collect_set(day).alias("known"),  # days + 1 at most
        F.min(F.when((day > 0) & ~F.col("open"), day)).alias("closed"),
    )
    gap = F.array_min(F.array_except(F.sequence(F.lit(1), F.lit(days + 1)), "known"))
    last = F.least(gap - 1, "closed")  # of the days at risk; a null is passed over
    leaving = (
        listing.select("listing_id", F.col("neighbourhood_id").alias("neighbourhood"))
        .join(seen.where("followed").select("listing_id", last.alias("last"), (F.col("closed") < gap).alias("filled")), "listing_id")
        .where("last > 0")
        .groupBy("neighbourhood", "last")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("filled").alias("filled"))
    )
    each = leaving.select("neighbourhood", "last", "n", "filled", F.explode(F.sequence(F.lit(1), "last")).alias("day"))
    counts = each.groupBy("neighbourhood", "day").agg(
        F.sum("n").alias("at_risk"), F.sum(F.when(F.col("day") == F.col("last"), F.col("filled")).otherwise(0)).alias("filled")
    )
    so_far = Window.partitionBy("neighbourhood").orderBy("day")
    return counts.withColumn("open_share", F.product(1 - F.col("filled") / F.col("at_risk")).over(so_far))


# Equivalent SQL (DuckDB dialect): runs of closed dates, found day by day.
OCCUPANCY_SPELLS_SQL = """
WITH d AS (SELECT listing_id, date, coalesce(bool_or(available), false) AS open FROM calendar_day GROUP BY ALL),
starts AS (SELECT listing_id, date FROM d WHERE NOT open
           AND NOT EXISTS (SELECT 1 FROM d p WHERE p.listing_id = d.listing_id AND p.date = d.date - 1 AND NOT p.open)),
ends AS (SELECT listing_id, date FROM d WHERE NOT open
         AND NOT EXISTS (SELECT 1 FROM d p WHERE p.listing_id = d.listing_id AND p.date = d.date + 1 AND NOT p.open)),
runs AS (SELECT s.listing_id, s.date AS start_date, min(e.date) AS end_date
         FROM starts s JOIN ends e ON e.listing_id = s.listing_id AND e.date >= s.date GROUP BY ALL)
SELECT listing_id, start_date, end_date, (end_date - start_date + 1)::INT AS days,
       EXISTS (SELECT 1 FROM d WHERE d.listing_id = runs.listing_id AND d.date = start_date - 1)
       AND EXISTS (SELECT 1 FROM d WHERE d.listing_id = runs.listing_id AND d.date = end_date + 1) AS complete
FROM runs
"""

# Equivalent SQL (DuckDB dialect): listings at risk are counted anew for each day.
BOOKING_CURVE_SQL = f"""
WITH c AS (SELECT cutoff_date::DATE AS cutoff FROM ({FEATURE_CUTOFF_DATES_SQL})),
d AS (SELECT listing_id, date - (SELECT cutoff FROM c) AS n, coalesce(bool_or(available), false) AS open
      FROM calendar_day GROUP BY ALL),
days AS (SELECT unnest(generate_series(1, {CURVE_DAYS})) AS day),
risk AS (SELECT l.neighbourhood_id AS neighbourhood, day, l.listing_id
         FROM listing l JOIN d s ON s.listing_id = l.listing_id AND s.n = 0 AND s.open CROSS JOIN days
         WHERE (SELECT count(*) FROM d WHERE d.listing_id = l.listing_id AND d.n BETWEEN 1 AND day) = day
           AND (SELECT count(*) FROM d WHERE d.listing_id = l.listing_id AND d.n BETWEEN 1 AND day - 1 AND NOT d.open) = 0),
k AS (SELECT neighbourhood, day, count(*) AS at_risk, count(*) FILTER (WHERE NOT d.open) AS filled
      FROM risk JOIN d ON d.listing_id = risk.listing_id AND d.n = day GROUP BY ALL)
SELECT neighbourhood, day::INT AS day, at_risk, filled,
       product(1 - filled / at_risk) OVER (PARTITION BY neighbourhood ORDER BY day) AS open_share
FROM k
"""
