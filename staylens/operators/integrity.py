"""Broken references and repeated keys across the warehouse tables.

Every check yields its offending keys with the number of rows behind each; the
counts of a check are sums over them. Facts are reduced to one row per key before
they meet another table, so a key that holds many rows costs one row in a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Checks in the order they are reported.
CHECKS = (
    "listing_host_null",
    "listing_host_unknown",
    "listing_neighbourhood_null",
    "listing_neighbourhood_unknown",
    "calendar_listing_unknown",
    "review_listing_unknown",
    "calendar_repeated",
    "calendar_conflicting",
    "review_repeated",
    "review_conflicting",
    "neighbourhood_without_price",
)
KEY_COLUMNS = {"listing_id": "long", "date": "date", "review_id": "long", "neighbourhood_id": "int"}


def _per_key(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("bad_rows"))


def _repeats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys with several rows, and whether these differ in another column (NULL equals NULL)."""
    rest = F.struct(*[c for c in df.columns if c not in keys])
    found = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("bad_rows"), F.min(rest).alias("a"), F.max(rest).alias("b"))
    return found.where("bad_rows > 1").select(*keys, "bad_rows", (~F.col("a").eqNullSafe(F.col("b"))).alias("differ"))


def offending_keys(listing: DataFrame, host: DataFrame, neighbourhood: DataFrame, calendar: DataFrame, review: DataFrame) -> DataFrame:
    """One row per check and offending key: check_name, the key's columns (others NULL), bad_rows.

    A NULL reference counts as null, never as unknown, in ``listing``; facts without
    a listing_id count as unknown.
    """
    days, reviews = _repeats(calendar, ["listing_id", "date"]), _repeats(review, ["review_id"])
    priced = listing.groupBy("neighbourhood_id").agg(F.count(F.lit(1)).alias("bad_rows"), F.count("listing_price").alias("prices"))
    found = {
        "listing_host_null": _per_key(listing.where("host_id is null"), "listing_id"),
        "listing_host_unknown": _per_key(listing.where("host_id is not null").join(host, "host_id", "left_anti"), "listing_id"),
        "listing_neighbourhood_null": _per_key(listing.where("neighbourhood_id is null"), "listing_id"),
        "listing_neighbourhood_unknown": _per_key(
            listing.where("neighbourhood_id is not null").join(neighbourhood, "neighbourhood_id", "left_anti"), "listing_id"
        ),
        "calendar_listing_unknown": _per_key(calendar, "listing_id").join(listing, "listing_id", "left_anti"),
        "review_listing_unknown": _per_key(review, "listing_id").join(listing, "listing_id", "left_anti"),
        "calendar_repeated": days,
        "calendar_conflicting": days.where("differ"),
        "review_repeated": reviews,
        "review_conflicting": reviews.where("differ"),
        "neighbourhood_without_price": priced.where("prices = 0"),
    }
    parts = [
        found[name].select(
            F.lit(name).alias("check_name"),
            *[(F.col(k) if k in found[name].columns else F.lit(None)).cast(t).alias(k) for k, t in KEY_COLUMNS.items()],
            "bad_rows",
        )
        for name in CHECKS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def integrity_summary(keys: DataFrame) -> DataFrame:
    """check_name, bad_rows and bad_keys of every check, those without offenders included."""
    counts = keys.groupBy("check_name").agg(F.sum("bad_rows").alias("bad_rows"), F.count(F.lit(1)).alias("bad_keys"))
    names = keys.sparkSession.createDataFrame([(c,) for c in CHECKS], "check_name string")
    zero = F.lit(0).cast("long")
    return names.join(counts, "check_name", "left").select(
        "check_name", F.coalesce("bad_rows", zero).alias("bad_rows"), F.coalesce("bad_keys", zero).alias("bad_keys")
    )


# Equivalent SQL (DuckDB dialect).
WAREHOUSE_INTEGRITY_SQL = """
WITH bad AS (
    SELECT 'listing_host_null' AS c, row(listing_id)::VARCHAR AS k FROM listing WHERE host_id IS NULL
    UNION ALL SELECT 'listing_host_unknown', row(listing_id)::VARCHAR FROM listing l
        WHERE host_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM host h WHERE h.host_id = l.host_id)
    UNION ALL SELECT 'listing_neighbourhood_null', row(listing_id)::VARCHAR FROM listing WHERE neighbourhood_id IS NULL
    UNION ALL SELECT 'listing_neighbourhood_unknown', row(listing_id)::VARCHAR FROM listing l
        WHERE neighbourhood_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM neighbourhood n WHERE n.neighbourhood_id = l.neighbourhood_id)
    UNION ALL SELECT 'calendar_listing_unknown', row(listing_id)::VARCHAR FROM calendar_day d
        WHERE NOT EXISTS (SELECT 1 FROM listing l WHERE l.listing_id = d.listing_id)
    UNION ALL SELECT 'review_listing_unknown', row(listing_id)::VARCHAR FROM review r
        WHERE NOT EXISTS (SELECT 1 FROM listing l WHERE l.listing_id = r.listing_id)
    UNION ALL SELECT 'calendar_repeated', row(listing_id, date)::VARCHAR FROM calendar_day
        QUALIFY count(*) OVER (PARTITION BY listing_id, date) > 1
    UNION ALL SELECT 'calendar_conflicting', row(d.listing_id, d.date)::VARCHAR FROM calendar_day d
        JOIN (SELECT listing_id, date FROM (SELECT DISTINCT * FROM calendar_day) GROUP BY ALL HAVING count(*) > 1) x
          ON d.listing_id IS NOT DISTINCT FROM x.listing_id AND d.date IS NOT DISTINCT FROM x.date
    UNION ALL SELECT 'review_repeated', row(review_id)::VARCHAR FROM review QUALIFY count(*) OVER (PARTITION BY review_id) > 1
    UNION ALL SELECT 'review_conflicting', row(r.review_id)::VARCHAR FROM review r
        JOIN (SELECT review_id FROM (SELECT DISTINCT * FROM review) GROUP BY ALL HAVING count(*) > 1) x
          ON r.review_id IS NOT DISTINCT FROM x.review_id
    UNION ALL SELECT 'neighbourhood_without_price', row(neighbourhood_id)::VARCHAR FROM listing
        QUALIFY count(listing_price) OVER (PARTITION BY neighbourhood_id) = 0
)
SELECT c.name, count(k)::BIGINT, count(DISTINCT k)::BIGINT
FROM (SELECT unnest([""" + ", ".join(f"'{c}'" for c in CHECKS) + """]) AS name) c LEFT JOIN bad ON bad.c = c.name GROUP BY c.name
"""
