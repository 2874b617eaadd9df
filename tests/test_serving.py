"""Laws of the scoring, audit and extract queries that have no equivalent SQL."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from staylens.operators import quality
from staylens.plans import feature_build, features


def test_pii_audit_law(spark, sf001):
    audit = feature_build.pii_audit_report(spark, sf001).collect()
    assert len(audit) == 10
    assert all(not r["in_dataset"] for r in audit if r["decision"] != "entity_key")
    assert {(r["table_name"], r["column_name"]) for r in audit if r["in_dataset"]} == {("listing", "listing_id")}


def test_preview_and_extract(spark, sf001):
    listing = features.Warehouse(spark, sf001).listing
    preview = features.table_preview(spark, sf001, n=5, order_by=["listing_id"]).collect()
    assert [r["listing_id"] for r in preview] == [r[0] for r in listing.select("listing_id").orderBy("listing_id").limit(5).collect()]
    assert features.table_preview(spark, sf001, n=10**6).count() == listing.count()
    extract = features.warehouse_column_extract(spark, sf001)
    assert "license" not in extract.columns
    assert extract.exceptAll(listing.select(*features.EXTRACT_COLUMNS)).count() == 0


def test_validation_report_matches_its_parts(spark, sf001):
    report = feature_build.feature_validation_report(spark, sf001).first()
    published = feature_build.published_features(spark, sf001)
    missing = [(r["column"], r["missing_rate"]) for r in quality.missing_report(published).collect()]
    assert [(m["column"], m["missing_rate"]) for m in report["missing_report"]] == missing
    labels = {r["high_demand_proxy"]: r["count"] for r in features.label_distribution(spark, sf001).collect()}
    assert {d["high_demand_proxy"]: d["count"] for d in report["label_distribution"]} == labels
    assert [c["statistic"] for c in report["calendar_coverage_summary"]] == quality.COVERAGE_STATISTICS
    assert report["target_values"] == [0, 1] and report["duplicate_listing_cutoff_rows"] == 0


def test_pseudonyms_never_show_the_id(spark, sf001):
    keys = features.host_pseudonyms(spark, sf001, "test-salt")
    assert keys.where(F.instr("host_key", F.col("host_id").cast("string")) > 0).count() == 0
    assert keys.select("host_key").distinct().count() == keys.select("host_id").distinct().count()
