"""Runs of closed days and booking curves, against SQL over the stored tables and on made-up calendars."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import assert_same, data_dir, duck

from staylens.operators import occupancy
from staylens.plans import market
from staylens.sources.warehouse import SCHEMAS

DAY = dt.date(2026, 9, 1)


def calendar(spark, rows):
    """``rows``: listing, day number, available."""
    return spark.createDataFrame([(k, DAY + dt.timedelta(days=n), a, None, None, None, None) for k, n, a in rows], SCHEMAS["calendar_day"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_calendars_match_sql(spark, scale):
    root = data_dir(scale)
    assert os.path.isdir(root)
    assert_same(market.listing_occupancy_spells(spark, root), duck(root).execute(occupancy.OCCUPANCY_SPELLS_SQL).fetchall())
    assert_same(market.time_to_booking_curve(spark, root), duck(root).execute(occupancy.BOOKING_CURVE_SQL).fetchall())


def test_spells_end_at_open_and_missing_days(spark):
    rows = [(1, 0, True), (1, 1, False), (1, 1, False), (1, 2, None), (1, 3, True), (1, 3, False), (1, 4, False), (1, 6, False), (1, 7, True), (2, 5, None)]
    got = {(r.listing_id, (r.start_date - DAY).days, (r.end_date - DAY).days, r.days, r.complete) for r in occupancy.occupancy_spells(calendar(spark, rows)).collect()}
    assert got == {(1, 1, 2, 2, True), (1, 4, 4, 1, False), (1, 6, 6, 1, False), (2, 5, 5, 1, False)}
    assert occupancy.occupancy_spells(calendar(spark, [])).count() == 0


def test_booking_curve_by_hand(spark):
    """Of four open listings one fills on day 1 and one on day 3, and one has no rows for day 2; the fifth starts closed."""
    days = {1: "TFTT", 2: "TTTF", 3: "TT T", 4: "TTTT", 5: "FTTT"}
    rows = [(k, n, c == "T") for k, line in days.items() for n, c in enumerate(line) if c != " "]
    homes = spark.createDataFrame([(k, None) for k in days], "listing_id long, neighbourhood_id int")
    got = [tuple(r) for r in occupancy.booking_curve(homes, calendar(spark, rows), DAY).orderBy("day").collect()]
    assert [r[:4] for r in got] == [(None, 1, 4, 1), (None, 2, 2, 0), (None, 3, 2, 1)]
    assert [r[4] for r in got] == pytest.approx([0.75, 0.75, 0.375])
