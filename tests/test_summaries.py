"""Summary operators on small hand-built tables, including odd rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from staylens.operators import file_summary as fs
from staylens.operators import market as m
from staylens.operators.privacy import strip_host_pii
from staylens.operators.quality import market_summary_checks
from staylens.plans import file_summary as file_job
from staylens.plans import market as market_job
from staylens.plans import modeling
from staylens.sources.files import write_csv
from staylens.sources.warehouse import SCHEMAS, Warehouse

D = dt.date


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def raw_row(lid, nb, price, nights=2, avail=100, reviews=10, host=7, name="made-up host"):
    return (lid, nb, price, nights, avail, reviews, host, name)


def test_neighbourhood_stats_medians_and_null_groups(spark):
    rows = [
        raw_row(1, "A", 1.0), raw_row(2, "A", 2.0), raw_row(3, "A", 3.0), raw_row(4, "A", 10.0),
        raw_row(5, None, 99.0),  # no neighbourhood: dropped
        raw_row(6, "A ", 5.0, reviews=None),  # spacing makes its own group; NULL reviews sum to 0
        raw_row(7, "B", None), raw_row(7, "B", None),  # repeated row counts twice; no price gives NULL
        raw_row(8, "C", -5.0),  # negative price kept
    ]
    out = {r["neighbourhood"]: r for r in m.neighbourhood_stats(frame(spark, "raw_listings", rows)).collect()}
    assert set(out) == {"A", "A ", "B", "C"}
    assert out["A"]["median_price"] == 2.5 and out["A"]["avg_price"] == 4.0
    assert out["A"]["num_listings"] == 4 and out["A"]["reviews_per_listing"] == 10.0
    assert out["A "]["total_reviews"] == 0
    assert out["B"]["num_listings"] == 2 and out["B"]["avg_price"] is None and out["B"]["median_price"] is None
    assert out["C"]["avg_price"] == -5.0


def test_segment_join_unknown_and_duplicates(spark):
    raw = frame(spark, "raw_listings", [raw_row(1, "A", 10.0), raw_row(2, "B", 20.0), raw_row(3, "C", 30.0)])
    segments = frame(
        spark,
        "neighbourhood_segment",
        [("A", "mixed", "high"), ("A", "mixed", "low"), ("B", "quiet", None), ("Z", "x", "y")],
    )
    out = sorted(
        (r["neighbourhood"], r["tourism_segment"], r["priority_level"])
        for r in fs.segment_summary(raw, segments).collect()
    )
    assert out == [("A", "mixed", "high"), ("A", "mixed", "low"), ("B", "quiet", "unknown"), ("C", "unknown", "unknown")]


def test_pii_strip_drops_names_and_ids(spark):
    raw = frame(spark, "raw_listings", [raw_row(1, "A", 1.0, host=42), raw_row(2, "A", 1.0, host=None)])
    out = strip_host_pii(raw, "pepper-01")
    assert "host_id" not in out.columns and "host_name" not in out.columns
    keys = {r["listing_id"]: r["host_key"] for r in out.collect()}
    assert keys[2] is None
    assert "42" not in keys[1] and len(keys[1]) == 64
    assert strip_host_pii(raw.drop("host_name", "host_id"), "pepper-01").columns == raw.drop("host_name", "host_id").columns


def test_file_summary_checks_first_failure(spark):
    raw = frame(spark, "raw_listings", [raw_row(1, "A", -10.0), raw_row(2, "B", 5.0, avail=400)])
    summary = fs.segment_summary(raw, frame(spark, "neighbourhood_segment", []))
    checks = {r["check_name"]: r for r in fs.file_summary_checks(spark, summary).collect()}
    assert not checks["avg_price_non_negative"]["passed"] and checks["avg_price_non_negative"]["first_failure"]
    assert not checks["availability_365_avg_in_range"]["passed"]
    assert not checks["availability_365_avg_in_range"]["first_failure"]
    assert sum(r["first_failure"] for r in checks.values()) == 1


def test_file_job_writes_nothing_on_failure(spark, scratch):
    raw = frame(spark, "raw_listings", [raw_row(1, "A", -10.0)])
    seg = frame(spark, "neighbourhood_segment", [("A", "mixed", "high")])
    write_csv(raw, f"{scratch}/raw.csv")
    write_csv(seg, f"{scratch}/seg.csv")
    with pytest.raises(fs.SummaryCheckFailed):
        file_job.run_file_summary(spark, f"{scratch}/raw.csv", f"{scratch}/seg.csv", f"{scratch}/out.csv", "test-salt")
    with pytest.raises(FileNotFoundError):
        file_job.listing_file_read(spark, f"{scratch}/missing")


def test_file_job_round_trip_keeps_spacing(spark, scratch):
    raw = frame(spark, "raw_listings", [raw_row(1, "Canal Ring East", 10.0), raw_row(2, "Canal Ring East ", 20.0)])
    seg = frame(spark, "neighbourhood_segment", [("Canal Ring East", "rising", None)])
    write_csv(raw, f"{scratch}/raw.csv")
    write_csv(seg, f"{scratch}/seg.csv")
    out = file_job.run_file_summary(spark, f"{scratch}/raw.csv", f"{scratch}/seg.csv", f"{scratch}/out.csv", "test-salt")
    assert sorted(r["neighbourhood"] for r in out.collect()) == ["Canal Ring East", "Canal Ring East "]


def calendar_rows(lid, dates_flags):
    return [(lid, d, a, None, None, 1, 30) for d, a in dates_flags]


def test_recent_window_bounds(spark):
    as_of = D(2026, 8, 31)
    cal = frame(
        spark,
        "calendar_day",
        calendar_rows(1, [(as_of - dt.timedelta(days=31), True), (as_of - dt.timedelta(days=30), False),
                          (as_of + dt.timedelta(days=100), None)]),
    )
    recent = m.calendar_recent(cal, as_of).first()
    assert recent["availability_30_rate"] == 0.0  # -30 (False) and +100 (NULL) are in, -31 is out
    stats = m.calendar_listing_stats(cal, as_of).first()
    assert stats["availability_365_rate"] == pytest.approx(1 / 3)


def test_market_summary_rates_are_per_listing_means(spark):
    listing = frame(
        spark,
        "listing",
        [
            (1, 1, 5, "r", "p", 2, None, None, None, None, 2, 30, None, None),
            (2, 1, 5, "r", "p", 2, None, None, None, None, 4, 30, None, None),
            (3, 1, None, "r", "p", 2, None, None, None, None, 1, 30, None, None),
        ],
    )
    as_of = D(2026, 8, 31)
    many = [(as_of, True)] * 9 + [(as_of, False)]  # a listing with a long repeated feed
    cal = frame(spark, "calendar_day", calendar_rows(1, many) + calendar_rows(2, [(as_of, False)]))
    review = frame(spark, "review", [(1, 1, as_of, 1, "x", None), (2, 9, as_of, 1, "x", None)])
    out = {r["neighbourhood"]: r for r in m.market_summary(listing, cal, review, as_of).collect()}
    assert out[5]["availability_30_rate"] == pytest.approx((0.9 + 0.0) / 2)
    assert out[5]["total_reviews"] == 1 and out[5]["avg_price"] is None
    assert out[None]["num_listings"] == 1 and out[None]["availability_30_rate"] is None
    assert out[None]["total_reviews"] == 0
    checks = market_summary_checks(m.market_summary(listing, cal, review, as_of)).first()
    assert not checks["passed"]
    assert checks["failed_checks"] == ["null_neighbourhoods_eq_0", "bad_prices_eq_0", "bad_availability_eq_0"]


def test_summaries_are_ordered_by_listings(spark):
    rows = [(k, 1, nb, "r", "p", 2, None, None, None, price, 2, 30, None, None)
            for k, (nb, price) in enumerate([(7, 10), (7, 20), (7, 60), (3, 40), (3, None), (9, 5), (None, 8)])]
    listing = frame(spark, "listing", [(*r[:9], None if r[9] is None else Decimal(r[9]), *r[10:]) for r in rows])
    as_of = D(2026, 8, 31)
    old, new = as_of - dt.timedelta(days=31), as_of - dt.timedelta(days=30)
    cal = frame(spark, "calendar_day", calendar_rows(0, [(old, True), (new, False)]) + calendar_rows(1, [(new, True)]))
    review = frame(spark, "review", [(k, 0, as_of, 1, "x", None) for k in range(6)])
    want = [(7, 3, 30.0, 20.0, 2.0, 6, 2.0, 0.5), (3, 2, 40.0, 40.0, 2.0, 0, 0.0, None),
            (9, 1, 5.0, 5.0, 2.0, 0, 0.0, None), (None, 1, 8.0, 8.0, 2.0, 0, 0.0, None)]
    assert [tuple(r) for r in m.baseline_summary(listing, cal, review, as_of).collect()] == want
    full = m.market_summary(listing, cal, review, as_of)
    all_dates = {7: 0.75}
    assert [tuple(r) for r in m.top_neighbourhoods(full, 3).collect()] == [(*r, all_dates.get(r[0])) for r in want[:3]]
    assert [tuple(r) for r in m.dashboard_view(full).collect()] == [(*r[:4], *r[5:], all_dates.get(r[0])) for r in want]
    recent = {r[0]: r[2] for r in m.calendar_recent(cal, as_of).select("listing_id", "avg_calendar_price_30", "availability_30_rate").collect()}
    assert recent == {0: 0.0, 1: 1.0}


def test_refresh_keeps_previous_snapshot_on_failure(spark, scratch, sf001):
    store_root = f"{scratch}/summary"
    checks = market_job.refresh_market_summary(spark, sf001, store_root=store_root, raise_on_failure=False).first()
    assert not checks["passed"]  # these tables hold a NULL neighbourhood
    store = market_job.summary_store(spark, sf001, store_root=store_root)
    assert store.latest(published_only=True) is None
    with pytest.raises(market_job.SummaryRefreshFailed):
        market_job.refresh_market_summary(spark, sf001, store_root=store_root)
    assert store.log().count() == 2


def _rank_bounds(values, eps):
    """Values of ascending rank floor((0.5 - eps) m) and ceil((0.5 + eps) m), ranks clamped to 1..m."""
    v = sorted(values)
    m = len(v)
    lo = min(max(math.floor((0.5 - eps) * m), 1), m)
    hi = min(max(math.ceil((0.5 + eps) * m), 1), m)
    return v[lo - 1], v[hi - 1]


def test_approximate_medians_within_rank_bounds(spark, sf001):
    summary = {r["neighbourhood"]: r for r in market_job.approximate_market_summary(spark, sf001).collect()}
    prices = {}
    for r in Warehouse(spark, sf001).listing.select("neighbourhood_id", "listing_price").collect():
        if r["listing_price"] is not None:
            prices.setdefault(r["neighbourhood_id"], []).append(float(r["listing_price"]))
    for nb, row in summary.items():
        if nb not in prices:
            assert row["median_price"] is None
            continue
        lo, hi = _rank_bounds(prices[nb], 0.01)
        assert lo <= row["median_price"] <= hi
    inputs = modeling.model_inputs(spark, sf001)
    approx = {r["column_name"]: r["fill_value"] for r in modeling.approximate_median_imputation(spark, sf001).collect()}
    for c, value in approx.items():
        column = [float(r[0]) for r in inputs.select(c).collect() if r[0] is not None]
        lo, hi = _rank_bounds(column, 0.001)
        assert lo <= value <= hi, c


def test_null_average_price_passes_the_file_checks(spark):
    raw = frame(spark, "raw_listings", [raw_row(1, "A", None)])
    summary = fs.segment_summary(raw, frame(spark, "neighbourhood_segment", []))
    checks = {r["check_name"]: r["passed"] for r in fs.file_summary_checks(spark, summary).collect()}
    assert all(checks.values())
