"""The summary that deliveries are added to equals a full rebuild. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from conftest import rows_of

from staylens.operators.market import market_summary
from staylens.plans.incremental_market import MarketState, OutdatedDelivery
from staylens.sources.warehouse import SCHEMAS

FIRST = dt.date(2026, 6, 1)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(4)
    day = lambda: FIRST + dt.timedelta(days=rng.randrange(92))
    listing = [(k, None, rng.choice([None, 1, 2]), "r", "p", 2, None, None, None, rng.choice([None, Decimal(k)]), k, 30, None, None) for k in range(20)]
    calendar = [(rng.randrange(23), day(), rng.choice([True, False, None]), None, None, None, None) for _ in range(900)] * 2
    review = [(k, rng.randrange(23), day(), 1, "x", None) for k in range(200)]
    rows = {"listing": listing, "calendar_day": calendar, "review": review}
    return {name: spark.createDataFrame(r, SCHEMAS[name]).cache() for name, r in rows.items()}


def test_summary_after_each_delivery_equals_a_rebuild(spark, tables, scratch):
    ends = [dt.date(2026, 6, 30), dt.date(2026, 7, 31), dt.date(2026, 8, 31)]
    between = lambda name, column, low, high: tables[name].where(f"{column} > '{low}' and {column} <= '{high}'")
    low = dt.date(2000, 1, 1)
    for end in ends:
        state = MarketState(spark, scratch)  # as after a restart
        calendar, review = between("calendar_day", "date", low, end), between("review", "review_date", low, end)
        if end == ends[1]:  # in two parts, the older half of the days last
            late = calendar.where("day(date) < 15")
            assert state.take_in("july b", end, tables["listing"], calendar.where("day(date) >= 15"), review.limit(0))
            assert state.take_in("july a", end, tables["listing"], late, review)
        else:
            assert state.take_in(str(end), end, tables["listing"], calendar, review)
            assert not state.take_in(str(end), end, tables["listing"], calendar, review)
        low = end
    got = state.summaries()
    for end in ends:
        whole = market_summary(tables["listing"], tables["calendar_day"].where(f"date <= '{end}'"), tables["review"].where(f"review_date <= '{end}'"), end)
        assert rows_of(map(tuple, got.where(f"as_of = '{end}'").drop("as_of").collect())) == rows_of(map(tuple, whole.collect()))
    with pytest.raises(OutdatedDelivery):
        state.take_in("june again", ends[0], tables["listing"], tables["calendar_day"], tables["review"])


def test_no_delivery_yet(spark, scratch):
    with pytest.raises(FileNotFoundError):
        MarketState(spark, scratch).summaries()
