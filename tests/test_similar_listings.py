"""Probable duplicates and price benchmarks, against SQL over all pairs and on made-up homes."""

from __future__ import annotations

import random
from decimal import Decimal
from statistics import median

import pytest
from conftest import assert_same, data_dir, duck

from staylens.operators.duplicates import PROBABLE_DUPLICATES_SQL, probable_duplicates
from staylens.operators.price_benchmark import PRICE_BENCHMARK_SQL, price_benchmark
from staylens.plans import market
from staylens.sources.warehouse import SCHEMAS

HOME = dict(
    listing_id=0, host_id=1, neighbourhood_id=3, room_type="Private room", property_type="Loft", accommodates=2, bedrooms=1.0, beds=1.0,
    bathrooms_text="1 bath", listing_price=Decimal("80.00"), minimum_nights=2, maximum_nights=30, instant_bookable=True, license=None,
)


def homes(spark, changes):
    rows = [{**HOME, "listing_id": k, **c} for k, c in enumerate(changes)]
    return spark.createDataFrame([tuple(r[c] for c in SCHEMAS["listing"].names) for r in rows], SCHEMAS["listing"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(market.probable_duplicate_listings, PROBABLE_DUPLICATES_SQL), (market.listing_price_benchmark, PRICE_BENCHMARK_SQL)])
def test_stored_listings_match_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), duck(root).execute(sql).fetchall())


def test_pairs_agree_in_enough_attributes_or_the_licence(spark):
    """The licences are made up for the test."""
    changes = [
        {"license": "AB-12/3"}, {"beds": None, "bathrooms_text": "1.0 baths", "host_id": None}, {"beds": 4.0, "bedrooms": 4.0, "accommodates": 9},
        {"license": "ab 123", "room_type": "x", "property_type": "x", "neighbourhood_id": None}, {"license": "Exempt", "beds": None, "bedrooms": None, "accommodates": 8},
        {"license": "exempt", "room_type": "y", "property_type": "y", "neighbourhood_id": 5},
    ]
    found = {(r.listing_a, r.listing_b): r for r in probable_duplicates(homes(spark, changes)).collect()}
    assert set(found) == {(0, 1), (0, 3)}
    assert len(found[0, 1].agreeing) == 9 and "beds" not in found[0, 1].agreeing and not found[0, 1].same_host
    assert "license" in found[0, 3].agreeing and len(found[0, 3].agreeing) == 8 and found[0, 3].same_host


@pytest.mark.parametrize("least", [5, 10])
def test_copies_and_other_limits_give_each_pair_once(spark, least):
    rng = random.Random(least)
    pick = lambda: {c: rng.choice([HOME[c], None if c in ("beds", "bedrooms") else HOME[c], type(HOME[c])(7)]) for c in ("beds", "bedrooms", "accommodates", "minimum_nights", "listing_price", "maximum_nights")}
    changes = [pick() for _ in range(40)] + [{}] * 5
    rows = [{**HOME, **c} for c in changes]
    same = lambda a, b: sum(a[c] is not None and a[c] == b[c] for c in HOME if c not in ("listing_id", "host_id", "instant_bookable", "license"))
    want = {(i, j): same(a, b) for i, a in enumerate(rows) for j, b in enumerate(rows) if i < j and same(a, b) >= least}
    found = probable_duplicates(homes(spark, changes), least).collect()
    assert {(r.listing_a, r.listing_b): len(r.agreeing) for r in found} == want and len(found) == len(want)


def test_own_price_is_left_out_of_the_median(spark):
    rng = random.Random(4)
    for size in (1, 2, 3, 4, 9, 10):
        prices = [rng.choice([None, Decimal(rng.randrange(6))]) for _ in range(size)]
        guests = [rng.randrange(1, 5) for _ in prices]
        rows = homes(spark, [{"listing_price": p, "accommodates": g} for p, g in zip(prices, guests)] + [{"neighbourhood_id": None}])
        found = {r.listing_id: r for r in price_benchmark(rows).collect()}
        assert tuple(found[size])[1:] == (0, None, None)
        for k, (price, guest) in enumerate(zip(prices, guests)):
            others = [float(p) for j, (p, g) in enumerate(zip(prices, guests)) if j != k and p is not None and abs(g - guest) <= 1]
            middle = median(others) if others else None
            assert tuple(found[k])[1:] == (len(others), middle, float(price) / middle if middle and price is not None else None)
