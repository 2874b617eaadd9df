"""Listings reviewed largely by the same guests: an exact similarity join of reviewer sets.

Similarity is shared reviewers over all reviewers of the two listings, so their sizes say
how many reviewers a pair must share. Pairs are found through reviewers in order of
activity, rarest first: a pair that shares enough shares half of them before too few
active reviewers are left in either listing for the other half. Only pairs that share so
many among their rarer reviewers are compared in full. So the most active guests, who
would connect almost every listing with every other, form no pairs, yet count in full for
the pairs found through others, and large listings with a guest or two in common are
never compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def likely_pairs(guests: DataFrame, least_shared: int, least_similarity: float) -> DataFrame:
    """small, large, sizes: every pair of listings that reaches both limits, and few others.

    ``guests`` holds each listing_id and reviewer_id once; ``sizes`` adds up the reviewers
    of both listings.
    """
    sizes = guests.groupBy("listing_id").agg(F.count(F.lit(1)).alias("size"))
    shared = with_activity(guests)

    # ``rest``: how many of a listing's reviewers are at least as active as this one.
    falling = Window.partitionBy("listing_id").orderBy(F.desc("activity"))
    levels = shared.groupBy("listing_id", "activity").agg(F.count(F.lit(1)).alias("n")).withColumn("rest", F.sum("n").over(falling)).drop("n")

    def needed(sizes: Column) -> Column:
        # Rounding may make it one too few, never one too many.
        share = F.ceil(sizes * (least_similarity / (1 + least_similarity)) - 1e-6)
        return F.greatest(F.lit(least_shared).cast("long"), share)

    def early(needed: Column) -> Column:
        return F.greatest(F.lit(1).cast("long"), F.floor(needed / 2))

    def left(needed: Column) -> Column:
        return needed - early(needed) + 1

    # The smallest listing that can be similar has ``least_similarity`` times as many reviewers.
    able = levels.join(sizes, "listing_id").where(F.col("rest") >= left(needed(F.col("size") * (1 + least_similarity))))
    openers = shared.join(able, ["listing_id", "activity"]).select("reviewer_id", "listing_id", "size", "rest")
    smaller = F.struct("a.size", "a.listing_id") < F.struct("b.size", "b.listing_id")
    both = F.col("a.size") + F.col("b.size")
    return (
        openers.alias("a")
        .join(openers.alias("b"), (F.col("a.reviewer_id") == F.col("b.reviewer_id")) & smaller & (F.least("a.rest", "b.rest") >= left(needed(both))))
        .groupBy(F.col("a.listing_id").alias("small"), F.col("b.listing_id").alias("large"), both.alias("sizes"))
        .agg(F.count(F.lit(1)).alias("found"))
        .where(F.col("found") >= early(needed(F.col("sizes"))))
        .drop("found")
    )


def with_activity(guests: DataFrame) -> DataFrame:
    """``guests`` with the number of listings that each reviewer went to, for reviewers of several."""
    activity = guests.groupBy("reviewer_id").agg(F.count(F.lit(1)).alias("activity")).where("activity > 1")
    return guests.join(activity, "reviewer_id")


def co_reviewed(reviews: DataFrame, least_shared: int = 2, least_similarity: float = 0.1) -> DataFrame:
    """listing_a < listing_b, shared_reviewers, similarity of every pair that reaches both limits.

    Repeated reviews count once; reviews without a listing or a reviewer are left out.
    """
    if least_shared < 1 or not 0 < least_similarity <= 1:
        raise ValueError("least_shared must be 1 or more and least_similarity above 0, up to 1")
    guests = reviews.select("listing_id", "reviewer_id").dropna().distinct()
    pairs = likely_pairs(guests, least_shared, least_similarity)
    # Each pair looks up the reviewers of its smaller listing among those of the larger one.
    of_small = guests.select(F.col("listing_id").alias("small"), "reviewer_id")
    of_large = guests.select(F.col("listing_id").alias("large"), "reviewer_id")
    counted = pairs.join(of_small, "small").join(of_large, ["large", "reviewer_id"]).groupBy("small", "large", "sizes").agg(F.count(F.lit(1)).alias("shared_reviewers"))
    similarity = F.col("shared_reviewers") / (F.col("sizes") - F.col("shared_reviewers"))
    return counted.where((F.col("shared_reviewers") >= least_shared) & (similarity >= least_similarity)).select(
        F.least("small", "large").alias("listing_a"), F.greatest("small", "large").alias("listing_b"), "shared_reviewers", similarity.alias("similarity")
    )


CO_REVIEWED_SQL = """
WITH g AS (SELECT DISTINCT listing_id, reviewer_id FROM review WHERE listing_id IS NOT NULL AND reviewer_id IS NOT NULL),
     n AS (SELECT listing_id, count(*) AS size FROM g GROUP BY listing_id),
     p AS (SELECT a.listing_id AS listing_a, b.listing_id AS listing_b, count(*) AS shared
           FROM g a JOIN g b ON a.reviewer_id = b.reviewer_id AND a.listing_id < b.listing_id GROUP BY ALL)
SELECT listing_a, listing_b, shared AS shared_reviewers, shared::DOUBLE / (x.size + y.size - shared) AS similarity
FROM p JOIN n x ON x.listing_id = listing_a JOIN n y ON y.listing_id = listing_b
WHERE shared >= 2 AND shared::DOUBLE / (x.size + y.size - shared) >= 0.1
"""
