"""Jobs that are run again after their input tables have changed."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from staylens.operators.preprocess import Preprocessor, fit_medians
from staylens.plans import features, market
from staylens.sources.files import read_checked, write_csv
from staylens.sources.warehouse import SCHEMAS

DAY = dt.date(2026, 8, 31)


def listing(k, neighbourhood, price=10):
    return (k, 1, neighbourhood, "r", "p", 2, None, None, None, Decimal(price), 2, 30, None, None)


def test_readers_keep_the_published_summary_when_a_refresh_fails(spark, scratch):
    put = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(f"{scratch}/{name}.parquet")
    put("listing", [listing(1, 5), listing(2, 6)])
    put("calendar_day", [(k, DAY, True, None, None, 1, 30) for k in (1, 2)])
    put("review", [(1, 1, DAY, 1, "x", None)])
    assert market.refresh_market_summary(spark, scratch).first()["passed"]
    before = market.dashboard_feed(spark, scratch).collect()
    put("listing", [listing(3, None)])
    with pytest.raises(market.SummaryRefreshFailed):
        market.refresh_market_summary(spark, scratch)
    assert market.dashboard_feed(spark, scratch).collect() == before and len(before) == 2


def test_csv_copies_equal_their_source(spark, scratch):
    texts = ["", None, " a ", "two\nlines", 'a "quoted" word', "back\\slash", '\\"', "a,b", "\\"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    write_csv(rows, f"{scratch}/copy.csv")
    back = read_checked(spark, f"{scratch}/copy.csv", rows.schema)
    assert dict(back.collect()) == dict(enumerate(texts))


def test_medians_of_distinct_values_and_ties(spark):
    rows = spark.range(10_000).select(
        (F.col("id") * 1.5).alias("even"), F.when(F.col("id") > 0, F.col("id").cast("double")).alias("odd"),
        (F.col("id") % 3).cast("double").alias("ties"), F.lit(None).cast("double").alias("none"), F.when(F.col("id") < 2, F.col("id") * 4.0).alias("two"),
    )
    assert fit_medians(rows, rows.columns) == {"even": 4999.5 * 1.5, "odd": 5000.0, "ties": 1.0, "two": 2.0}


def test_labels_need_only_the_calendar(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/calendar_day.parquet").write.parquet(f"{scratch}/calendar_day.parquet")
    assert features.demand_labels(spark, scratch).count() > 0
    with pytest.raises(ValueError):
        features.feature_table(spark, sf001, past=350)
