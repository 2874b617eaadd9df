"""Inputs scrambled one at a time, on a made-up table whose label one input decides."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staylens.operators import importance
from staylens.operators.preprocess import fit_preprocessor
from staylens.plans import serving


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(8)
    made = []
    for k in range(400):
        beds = rng.randrange(8)
        made.append((k, int(beds + rng.random() * 2 > 4), float(beds), rng.choice(["Loft", "House", None]), 3.0, rng.random()))
    return spark.createDataFrame(made, "listing_id long, high_demand_proxy int, beds double, room_type string, fixed double, unused double")


@pytest.mark.parametrize("together", [100_000, 50])
def test_each_row_gives_its_values_once(monkeypatch, rows, together):
    monkeypatch.setattr(importance, "DEALT_TOGETHER", together)
    columns = ["beds", "room_type", "unused"]
    dealt = importance.with_donors(rows, columns, "listing_id", 3, 42)
    own = Counter(tuple(r) for r in rows.select(*columns).collect())
    again = {r.listing_id: r.donor for r in importance.with_donors(rows.repartition(7), columns, "listing_id", 3, 42).where("repeat = 2").collect()}
    for repeat in (1, 2, 3):
        found = dealt.where(F.col("repeat") == repeat).collect()
        assert Counter(tuple(r.donor) for r in found) == own and sum(r.donor.unused == r.unused for r in found) == 0
        assert ({r.listing_id: r.donor for r in found} == again) == (repeat == 2)


def test_stored_model_has_one_row_for_each_input(spark, odd):
    found = serving.input_importance(spark, odd, repeats=2).collect()
    assert len(found) == len({r.column_name for r in found}) > 20 and len({r.baseline_roc_auc for r in found}) == 1
