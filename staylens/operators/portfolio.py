"""Demand and host-portfolio views built on the published features and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.privacy import pseudonym
from staylens.operators.features import FEATURE_TABLE_SQL, MULTI_CUTOFF_FEATURE_SQL
from staylens.operators.market import calendar_listing_stats


def neighbourhood_demand_share(features: DataFrame) -> DataFrame:
    """Per neighbourhood name and cutoff: labelled listings, high-demand listings,
    their share, and the mean future available rate. Largest first.

    One aggregation over the feature rows (one row per listing and cutoff).
    """
    return (
        features.groupBy("neighbourhood_name", "cutoff_date")
        .agg(
            F.count(F.lit(1)).alias("labelled_listings"),
            F.count_if(F.col("high_demand_proxy") == 1).alias("high_demand_listings"),
            F.avg("future_available_rate_30d").alias("mean_future_available_rate"),
        )
        .withColumn("high_demand_share", F.col("high_demand_listings") / F.col("labelled_listings"))
        .select(
            "neighbourhood_name", "cutoff_date", "labelled_listings", "high_demand_listings", "high_demand_share",
            "mean_future_available_rate",
        )
        .repartition(1)
        .sortWithinPartitions(F.col("labelled_listings").desc(), F.col("neighbourhood_name").asc_nulls_last(), "cutoff_date")
    )


def host_portfolio_summary(listing: DataFrame, host: DataFrame, calendar: DataFrame, salt: str, as_of) -> DataFrame:
    """Per host, released only under its salted pseudonym: listings, distinct
    neighbourhoods, superhost flag and the mean of its listings' availability.

    Calendar rows are aggregated per listing first; the per-listing rows then
    meet the listing table, and listings meet hosts by host_id. Listings
    without a host id are left out; a host id without a host row keeps a
    NULL superhost flag.
    """
    rates = calendar_listing_stats(calendar.select("listing_id", "date", "available"), as_of)
    per_listing = (
        listing.where(F.col("host_id").isNotNull())
        .select("listing_id", "host_id", "neighbourhood_id")
        .join(rates, "listing_id", "left")
    )
    per_host = per_listing.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("neighbourhood_id").alias("neighbourhoods"),
        F.avg("availability_365_rate").alias("mean_availability_365_rate"),
        F.avg("availability_30_rate").alias("mean_availability_30_rate"),
    )
    return per_host.join(host.select("host_id", "is_superhost"), "host_id", "left").select(
        pseudonym("host_id", salt).alias("host_key"),
        "listings",
        "neighbourhoods",
        "is_superhost",
        "mean_availability_365_rate",
        "mean_availability_30_rate",
    )


# Equivalent SQL (DuckDB dialect) at the defaults (salt 'pepper-01', as_of 2026-08-31).
NEIGHBOURHOOD_DEMAND_SHARE_SQL = f"""
SELECT neighbourhood_name, cutoff_date, count(*)::BIGINT AS labelled_listings,
       count(*) FILTER (WHERE high_demand_proxy = 1)::BIGINT AS high_demand_listings,
       (count(*) FILTER (WHERE high_demand_proxy = 1))::DOUBLE / count(*) AS high_demand_share,
       avg(future_available_rate_30d) AS mean_future_available_rate
FROM ({FEATURE_TABLE_SQL})
GROUP BY neighbourhood_name, cutoff_date
ORDER BY labelled_listings DESC, neighbourhood_name ASC NULLS LAST, cutoff_date
"""

HOST_PORTFOLIO_SUMMARY_SQL = """
WITH cal AS (
  SELECT listing_id,
         avg(CASE WHEN available THEN 1.0 ELSE 0.0 END)::DOUBLE AS r365,
         avg(CASE WHEN date >= DATE '2026-08-31' - INTERVAL 30 DAY
                  THEN CASE WHEN available THEN 1.0 ELSE 0.0 END END)::DOUBLE AS r30
  FROM calendar_day GROUP BY listing_id
), p AS (
  SELECT l.host_id, count(*)::BIGINT AS listings, count(DISTINCT l.neighbourhood_id)::BIGINT AS neighbourhoods,
         avg(c.r365) AS mean_availability_365_rate, avg(c.r30) AS mean_availability_30_rate
  FROM listing l LEFT JOIN cal c ON c.listing_id = l.listing_id
  WHERE l.host_id IS NOT NULL GROUP BY l.host_id
)
SELECT sha256('pepper-01_' || CAST(p.host_id AS VARCHAR)) AS host_key, p.listings, p.neighbourhoods,
       h.is_superhost, p.mean_availability_365_rate, p.mean_availability_30_rate
FROM p LEFT JOIN host h ON h.host_id = p.host_id
"""


def neighbourhood_price_bands(listing: DataFrame) -> DataFrame:
    """Per neighbourhood id: listings, priced listings and their share, and the
    interpolated quartiles of listing price (exact; one counter per distinct
    price and neighbourhood, merged map-side)."""
    price = F.col("listing_price").cast("double")
    q = F.percentile(price, [0.25, 0.5, 0.75])
    return (
        listing.groupBy(F.col("neighbourhood_id").alias("neighbourhood"))
        .agg(F.count(F.lit(1)).alias("listings"), F.count(price).alias("priced_listings"), q.alias("q"))
        .select(
            "neighbourhood",
            "listings",
            "priced_listings",
            (F.col("priced_listings") / F.col("listings")).alias("priced_share"),
            F.col("q")[0].alias("price_p25"),
            F.col("q")[1].alias("price_median"),
            F.col("q")[2].alias("price_p75"),
        )
    )


def listing_availability_trend(calendar: DataFrame) -> DataFrame:
    """Per listing and calendar week (weeks start on Monday): rows and the
    available share, NULL availability counting as unavailable. Repeated
    feed rows count, as everywhere in the calendar features."""
    week = F.date_trunc("week", F.col("date")).cast("date")
    return calendar.groupBy("listing_id", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("calendar_rows"),
        F.avg(F.when(F.col("available"), 1.0).otherwise(0.0)).alias("available_share"),
    )


NEIGHBOURHOOD_PRICE_BANDS_SQL = """
SELECT neighbourhood_id AS neighbourhood, count(*)::BIGINT AS listings,
       count(listing_price)::BIGINT AS priced_listings,
       count(listing_price)::DOUBLE / count(*) AS priced_share,
       quantile_cont(CAST(listing_price AS DOUBLE), 0.25) AS price_p25,
       quantile_cont(CAST(listing_price AS DOUBLE), 0.5) AS price_median,
       quantile_cont(CAST(listing_price AS DOUBLE), 0.75) AS price_p75
FROM listing GROUP BY neighbourhood_id
"""

LISTING_AVAILABILITY_TREND_SQL = """
SELECT listing_id, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*)::BIGINT AS calendar_rows,
       avg(CASE WHEN available THEN 1.0 ELSE 0.0 END)::DOUBLE AS available_share
FROM calendar_day GROUP BY listing_id, CAST(date_trunc('week', date) AS DATE)
"""

# Equivalent SQL (DuckDB dialect): the demand share at the five default backfill cutoffs.
NEIGHBOURHOOD_DEMAND_TREND_SQL = NEIGHBOURHOOD_DEMAND_SHARE_SQL.replace(FEATURE_TABLE_SQL, MULTI_CUTOFF_FEATURE_SQL)
