"""Each listing's price against those of similar homes nearby.

A listing's comparables are the priced listings of its neighbourhood and room type that
host about as many guests, without itself. Their median is read from the few prices in
the middle of the whole group: leaving one price out moves the middle by one place at
most. So each group is ranked once, over its distinct prices, however many listings
it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def price_benchmark(listing: DataFrame, guests_apart: int = 1) -> DataFrame:
    """One row per listing: listing_id, comparables, median_price, price_ratio.

    Comparables host at most ``guests_apart`` guests more or fewer. A price of 0 counts.
    A listing without a neighbourhood has no comparables. The ratio is NULL without a
    price, without comparables and where their median is 0.
    """
    kind = ["neighbourhood_id", "room_type", "accommodates"]
    priced = listing.where(F.col("listing_price").isNotNull()).groupBy(*kind, "listing_price").agg(F.count(F.lit(1)).alias("n"))
    reach = F.explode(F.sequence(F.col("accommodates") - guests_apart, F.col("accommodates") + guests_apart))
    near = priced.withColumn("accommodates", reach).groupBy(*kind, "listing_price").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*kind)
    ranked = near.withColumns({"upto": F.sum("n").over(group.orderBy("listing_price")), "total": F.sum("n").over(group)})
    # The prices at places (total - 2) / 2 to (total + 1) / 2, counted from 0, hold every median asked for below.
    first = F.floor((F.col("total") - 2) / 2)
    at = lambda k: F.max(F.when((F.col("upto") > first + k) & (F.col("upto") - F.col("n") <= first + k), F.col("listing_price"))).cast("double")
    middles = ranked.groupBy(*kind).agg(F.max("total").alias("total"), F.array(*[at(k) for k in range(3)]).alias("middle"))

    own = F.col("listing_price").cast("double")
    has_own = own.isNotNull()
    count = F.coalesce(F.col("total"), F.lit(0)) - has_own.cast("long")

    def ranked_price(place: Column) -> Column:
        """The comparable at a place counted from 0: one further in the group if the listing's own price comes before."""
        start = F.floor((F.col("total") - 2) / 2)
        here = F.get("middle", (place - start).cast("int"))
        return F.when(has_own & (here >= own), F.get("middle", (place - start + 1).cast("int"))).otherwise(here)

    median = F.when(count > 0, (ranked_price(F.floor((count - 1) / 2)) + ranked_price(F.floor(count / 2))) / 2)
    found = listing.select("listing_id", *kind, "listing_price").join(middles, kind, "left")
    none = F.col("neighbourhood_id").isNull()
    return found.select("listing_id", F.when(none, 0).otherwise(count).alias("comparables"), F.when(~none, median).alias("median_price"), own.alias("own")).select(
        "listing_id", "comparables", "median_price", F.when(F.col("median_price") != 0, F.col("own") / F.col("median_price")).alias("price_ratio")
    )


PRICE_BENCHMARK_SQL = """
SELECT a.listing_id, count(b.listing_id)::BIGINT AS comparables, quantile_cont(b.listing_price::DOUBLE, 0.5) AS median_price,
       a.listing_price::DOUBLE / nullif(quantile_cont(b.listing_price::DOUBLE, 0.5), 0) AS price_ratio
FROM listing a LEFT JOIN listing b
  ON a.neighbourhood_id = b.neighbourhood_id AND a.room_type = b.room_type AND abs(a.accommodates - b.accommodates) <= 1
 AND b.listing_price IS NOT NULL AND a.listing_id <> b.listing_id
GROUP BY a.listing_id, a.listing_price
"""
