"""Physical plans: no Python in the row path, filters and columns pushed to the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from staylens.operators import backfill, occupancy, spread
from staylens.operators import features as fops
from staylens.plans import features, market, modeling, serving


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        market.market_summary,
        market.baseline_neighbourhood_summary,
        features.feature_table,
        modeling.design_matrix,
        serving.score_request_validation,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_in_the_row_path(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_recent_window_reaches_the_scan(spark, sf001):
    text = plan_text(market.baseline_neighbourhood_summary(spark, sf001))
    calendar_scan = [block for block in text.split("\n\n") if "calendar_day.parquet" in block][0]
    assert "PushedFilters" in calendar_scan and "GreaterThanOrEqual(date,2026-08-01)" in calendar_scan
    assert "ReadSchema: struct<listing_id:bigint,date:date,available:boolean>" in calendar_scan


def test_feature_windows_reach_the_scan(spark, sf001):
    text = plan_text(features.feature_table(spark, sf001))
    scans = [block for block in text.split("\n\n") if "calendar_day.parquet" in block]
    assert scans and all("GreaterThanOrEqual(date,2026-06-02)" in s and "LessThanOrEqual(date,2026-09-30)" in s for s in scans)
    assert all("price" not in s.split("ReadSchema")[1] for s in scans)


def test_backfill_scans_calendar_once(spark, sf001):
    w = features.Warehouse(spark, sf001)
    df = fops.feature_table(
        w.listing, w.host, w.neighbourhood, w.calendar_day, w.review, list(features.DEFAULT_BACKFILL_CUTOFFS)
    )
    scans = [block for block in plan_text(df).split("\n\n") if "Scan parquet" in block and "calendar_day" in block]
    assert len(scans) == 1


@pytest.mark.parametrize("job", [market.market_summary, features.feature_table], ids=lambda j: j.__name__)
def test_calendar_is_scanned_once(spark, sf001, job):
    scans = [b for b in plan_text(job(spark, sf001)).split("\n\n") if "Scan parquet" in b and "calendar_day" in b]
    assert len(scans) == 1


def test_facts_are_dealt_by_listing_however_small_they_shuffle(spark, sf001, monkeypatch):
    """Else Spark puts ever more rows of the calendar, or reviews, in one task."""
    monkeypatch.setattr(spread, "FEW_ROWS", 1000)
    calendar, review = (features.Warehouse(spark, sf001).table(t) for t in ("calendar_day", "review"))
    assert spread.by_listing(calendar).rdd.getNumPartitions() == min(-(-calendar.count() // 1000), spread.PLAIN_TASKS)
    for rows in (occupancy.occupancy_spells(calendar), backfill.calendar_labels_and_windows_at(calendar, features.DEFAULT_BACKFILL_CUTOFFS)):
        assert "REPARTITION_BY_NUM" in plan_text(rows)
    # Every step on reviews keeps to the tasks that they were dealt to.
    reviews = plan_text(backfill.review_features_at(review, features.DEFAULT_BACKFILL_CUTOFFS))
    assert "REPARTITION_BY_NUM" in reviews and "ENSURE_REQUIREMENTS" not in reviews


def test_likely_duplicates_are_not_gathered_on_the_driver(spark, sf001):
    assert "Broadcast" not in plan_text(market.probable_duplicate_listings(spark, sf001))


def test_drift_reads_stored_request_inputs(spark, sf001):
    assert "variant" not in plan_text(serving.serving_feature_drift(spark, sf001)).lower()
