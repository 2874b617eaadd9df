"""Pairs of listings with the same guests, against SQL over all pairs."""

from __future__ import annotations

import random

import pytest
from conftest import assert_same, data_dir, duck

from staylens.operators.co_reviews import CO_REVIEWED_SQL, co_reviewed, likely_pairs
from staylens.plans import market


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_reviews_match_sql(spark, scale):
    root = data_dir(scale)
    assert_same(market.co_reviewed_listings(spark, root), duck(root).execute(CO_REVIEWED_SQL).fetchall())


@pytest.mark.parametrize("least_shared,least_similarity", [(1, 0.5), (2, 0.1), (3, 0.3), (2, 1.0)])
def test_equals_all_pairs(spark, least_shared, least_similarity):
    """Guests 0 to 2 review almost everything, so some pairs have no other guest in common."""
    rng = random.Random(least_shared)
    sets = {k: {g for g in range(3) if rng.random() < 0.8} | {rng.randrange(3, 40) for _ in range(rng.randrange(8))} for k in range(60)}
    rows = [(k, g) for k, guests in sets.items() for g in guests] * 2 + [(None, 1), (3, None)]
    want = {}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common >= least_shared and common / len(sets[a] | sets[b]) >= least_similarity:
                want[a, b] = (common, common / len(sets[a] | sets[b]))
    found = co_reviewed(spark.createDataFrame(rows, "listing_id long, reviewer_id long"), least_shared, least_similarity).collect()
    assert {(r.listing_a, r.listing_b): (r.shared_reviewers, r.similarity) for r in found} == want and len(found) == len(want)


def test_guests_of_every_listing_form_no_pairs_alone(spark):
    """The most active guest is never needed to find a pair of two shared guests."""
    rows = [(k, 0) for k in range(50)] + [(k, 100 + k) for k in range(50)]
    assert co_reviewed(spark.createDataFrame(rows, "listing_id long, reviewer_id long")).count() == 0
    with pytest.raises(ValueError):
        co_reviewed(spark.createDataFrame(rows, "listing_id long, reviewer_id long"), least_similarity=0)


def test_large_listings_with_one_common_guest_are_not_compared(spark):
    """Listings 1 and 2 share 1 of their 50 guests, 3 and 4 share 10. Each guest went to two listings."""
    stays = {1: range(50), 2: range(49, 99), 3: range(100, 150), 4: range(140, 190)}
    rows = [(k, g) for k, guests in stays.items() for g in guests]
    rows += [(1000 + g, g) for g in {*range(190)} - {49, 99, *range(140, 150)}]
    guests = spark.createDataFrame(rows, "listing_id long, reviewer_id long")
    assert {(r.small, r.large) for r in likely_pairs(guests, 2, 0.1).collect()} == {(3, 4)}
