"""Homes that are probably listed twice: pairs of listings that agree in licence or in most attributes.

Listings with the same attributes share a profile, and profiles are compared instead of
listings. Each profile is looked up under every choice of as many attributes as must
agree, so two profiles meet only if they form pairs of the result. They meet once for
each choice that agrees; the pair is taken from the choice of their first agreeing
attributes alone.

All joins are merge joins. The rows for all choices are many times the listings that Spark
judges their size by, so it would gather them on the driver to send them to every task.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.cleaning import parse_bathrooms
from staylens.operators.features import BATHROOMS_PARSE_SQL

ATTRIBUTES = [
    "accommodates", "bathrooms", "bedrooms", "beds", "listing_price", "maximum_nights", "minimum_nights", "neighbourhood_id", "property_type", "room_type",
]


def _same(name: str) -> Column:
    return F.coalesce(F.col(f"a.profile.{name}") == F.col(f"b.profile.{name}"), F.lit(False))


def _agreeing_bits() -> Column:
    """The agreeing attributes of profiles ``a`` and ``b`` as a number with one bit for each."""
    return sum((F.when(_same(name), 1 << k).otherwise(0) for k, name in enumerate(ATTRIBUTES)), F.lit(0))


def probable_duplicates(listing: DataFrame, least_agreeing: int = 8) -> DataFrame:
    """listing_a < listing_b, agreeing, same_host of every pair that agrees in licence or in ``least_agreeing`` attributes.

    NULL agrees with nothing. Of a licence only ASCII letters and digits count, without
    case, and it must hold a digit. ``agreeing`` names what agrees, in order of name.
    """
    if not 1 <= least_agreeing <= len(ATTRIBUTES):
        raise ValueError(f"least_agreeing must be 1 to {len(ATTRIBUTES)}")
    licence = F.lower(F.regexp_replace("license", "[^A-Za-z0-9]", ""))
    homes = listing.withColumn("bathrooms", parse_bathrooms(F.col("bathrooms_text"))).select(
        "listing_id", "host_id", F.when(licence.rlike("[0-9]"), licence).alias("licence"), F.struct(*ATTRIBUTES).alias("profile")
    )

    choices = []
    for chosen in combinations(range(len(ATTRIBUTES)), least_agreeing):
        values = [F.col(f"profile.{ATTRIBUTES[k]}") for k in chosen]
        known = F.lit(True)
        for value in values:
            known &= value.isNotNull()
        bits = F.lit(sum(1 << k for k in chosen))
        upto = F.lit((1 << chosen[-1] + 1) - 1)  # all attributes up to the last chosen one
        choices.append(F.when(known, F.struct(bits.alias("bits"), upto.alias("upto"), F.xxhash64(*values).alias("key"))))
    profiles = homes.select("profile").distinct().select("profile", F.inline(F.array_compact(F.array(*choices))))
    meeting = (F.col("a.bits") == F.col("b.bits")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.profile") <= F.col("b.profile"))
    first_choice = _agreeing_bits().bitwiseAND(F.col("a.upto")) == F.col("a.bits")
    alike = profiles.alias("a").join(profiles.alias("b").hint("merge"), meeting & first_choice).select(F.col("a.profile").alias("one"), F.col("b.profile").alias("other"))

    ordered = F.col("a.listing_id") < F.col("b.listing_id")
    by_profile = (
        alike.join(homes.alias("a").hint("merge"), F.col("one") == F.col("a.profile"))
        .join(homes.alias("b").hint("merge"), F.col("other") == F.col("b.profile"))
        .where((F.col("one") != F.col("other")) | ordered)
    )
    by_licence = homes.alias("a").join(homes.alias("b").hint("merge"), (F.col("a.licence") == F.col("b.licence")) & ordered)
    too_few = F.bit_count(_agreeing_bits()) < least_agreeing  # the others are found by profile
    names = sorted([*ATTRIBUTES, "license"])
    same = lambda name: F.col("a.licence") == F.col("b.licence") if name == "license" else _same(name)
    result = [
        F.least("a.listing_id", "b.listing_id").alias("listing_a"),
        F.greatest("a.listing_id", "b.listing_id").alias("listing_b"),
        F.array_compact(F.array(*[F.when(same(name), F.lit(name)) for name in names])).alias("agreeing"),
        F.coalesce(F.col("a.host_id") == F.col("b.host_id"), F.lit(False)).alias("same_host"),
    ]
    return by_profile.select(*result).unionByName(by_licence.where(too_few).select(*result))


PROBABLE_DUPLICATES_SQL = f"""
WITH l AS (SELECT listing.*, p.bathrooms, lower(regexp_replace(license, '[^A-Za-z0-9]', '', 'g')) AS licence
           FROM listing JOIN ({BATHROOMS_PARSE_SQL}) p USING (listing_id)),
     pairs AS (SELECT a.listing_id AS listing_a, b.listing_id AS listing_b, coalesce(a.host_id = b.host_id, false) AS same_host,
                      list_filter([{", ".join(f"CASE WHEN a.{c} = b.{c} THEN '{c}' END" for c in ATTRIBUTES)}], lambda x: x IS NOT NULL) AS same,
                      coalesce(a.licence = b.licence AND regexp_matches(a.licence, '[0-9]'), false) AS same_licence
               FROM l a JOIN l b ON a.listing_id < b.listing_id)
SELECT listing_a, listing_b, list_sort(CASE WHEN same_licence THEN list_append(same, 'license') ELSE same END) AS agreeing, same_host
FROM pairs WHERE same_licence OR len(same) >= 8
"""
