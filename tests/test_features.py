"""Point-in-time features, labels, pruning and checks on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staylens.functions.cleaning import parse_bathrooms
from staylens.operators import features as f
from staylens.operators import quality as q
from staylens.plans import feature_build
from staylens.plans import features as feature_job
from staylens.sources.files import write_csv
from staylens.sources.warehouse import SCHEMAS

C = dt.date(2026, 8, 31)


def days(n):
    return C + dt.timedelta(days=n)


def cal(spark, rows):
    return spark.createDataFrame([(lid, d, a, None, None, mn, 30) for lid, d, a, mn in rows], SCHEMAS["calendar_day"])


def test_history_and_recent_window_edges(spark):
    rows = [(1, days(-91), True, 9), (1, days(-90), True, 1), (1, days(-30), True, 1), (1, days(-29), False, 3),
            (1, days(0), None, 3), (1, days(1), True, 9)]
    out = f.calendar_window_features(cal(spark, rows), [C]).first()
    assert out["available_days_last_90d"] == 2  # -90, -30; -29 false; 0 NULL counts as unavailable
    assert out["available_rate_last_90d"] == pytest.approx(2 / 4)
    assert out["available_days_last_30d"] == 0  # -29 (False) and 0 (NULL) are the recent rows
    assert out["available_rate_last_30d"] == 0.0
    assert out["avg_minimum_nights_calendar_last_30d"] == 3.0
    assert out["avg_minimum_nights_calendar_last_90d"] == pytest.approx(2.0)


def test_recent_rate_null_without_recent_rows(spark):
    out = f.calendar_window_features(cal(spark, [(1, days(-60), True, 2)]), [C]).first()
    assert out["available_rate_last_30d"] is None and out["available_days_last_30d"] == 0


def test_rate_counts_null_in_denominator(spark):
    rows = [(1, days(-2), True, 1), (1, days(-1), False, 1), (1, days(0), None, 1)]
    assert f.calendar_window_features(cal(spark, rows), [C]).first()["available_rate_last_90d"] == pytest.approx(1 / 3)


def test_label_threshold_is_inclusive(spark):
    nine = [(1, days(i), i <= 9, 1) for i in range(1, 31)]
    ten = [(2, days(i), i <= 10, 1) for i in range(1, 31)]
    edge = [(3, days(0), True, 1), (3, days(31), True, 1), (3, days(30), False, 1)]
    out = {r["listing_id"]: r for r in f.demand_labels(cal(spark, nine + ten + edge), [C]).collect()}
    assert out[1]["high_demand_proxy"] == 1 and out[2]["high_demand_proxy"] == 0
    assert out[3]["future_calendar_days_observed_30d"] == 1  # only day +30 is in (c, c + 30]


def test_resolve_cutoff_needs_121_dates():
    ok = {"calendar_min_date": D(0), "calendar_max_date": D(120), "review_min_date": None, "review_max_date": None}
    assert f.resolve_cutoff(ok)["history_start_date"] == D(0)
    with pytest.raises(f.CutoffError):
        f.resolve_cutoff({**ok, "calendar_max_date": D(119)})


def D(n):
    return dt.date(2026, 1, 1) + dt.timedelta(days=n)


def test_review_features_cutoff_and_recency(spark):
    rev = spark.createDataFrame(
        [(1, 1, C, 10, "x", 100), (2, 1, days(1), 11, "x", 900), (3, 1, days(-5), 10, "x", None),
         (3, 1, days(-5), 10, "x", None)],
        SCHEMAS["review"],
    )
    out = f.review_features(rev, [C]).first()
    assert out["total_reviews_before_cutoff"] == 3 and out["unique_reviewers_before_cutoff"] == 1
    assert out["max_comment_len_before_cutoff"] == 100 and out["days_since_last_review"] == 0


def test_bathrooms_text(spark):
    texts = ["1.5 baths", "Half-bath", " Shared half bath ", "2 half baths", "3.5 Baths ", "ask", "", None, "\t2 baths\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_bathrooms("t")).collect()]
    assert got == [1.5, 0.5, 0.5, 0.5, 3.5, None, None, None, 2.0]


def test_unusable_columns(spark):
    n = 100
    rows = [(i, i if i < 5 else None, i if i < 4 else None, 1 if i % 2 else None, 7) for i in range(n)]
    df = spark.createDataFrame(rows, "listing_id long, exactly95 int, over95 int, one_value_half_null int, constant int")
    out = {r["column_name"]: r for r in q.column_usability(df).collect()}
    assert not out["exactly95"]["dropped"] and out["over95"]["dropped"]
    assert not out["one_value_half_null"]["dropped"] and out["one_value_half_null"]["distinct_values"] == 2
    assert out["constant"]["dropped"] and "listing_id" not in out


def test_feature_checks_reject_single_class_and_leaks(spark):
    df = spark.createDataFrame([(1, C, 1, "a"), (2, C, 1, "b")], "listing_id long, cutoff_date date, high_demand_proxy int, future_x string")
    out = q.feature_table_checks(df).first()
    assert not out["passed"] and out["target_values"] == [1] and out["future_leakage_columns"] == ["future_x"]
    dup = spark.createDataFrame([(1, C, 0), (1, C, 1)], "listing_id long, cutoff_date date, high_demand_proxy int")
    assert q.feature_table_checks(dup).first()["duplicate_listing_cutoff_rows"] == 1


def test_backfill_rows_equal_single_cutoff_tables(spark, sf001, scratch):
    cutoffs = [dt.date(2026, 8, 24), dt.date(2026, 8, 31)]
    both = feature_job.backfill_features(spark, sf001, f"{scratch}/bf", cutoffs)
    for c in cutoffs:
        single = feature_job.feature_table(spark, sf001, cutoff=c)
        part = both.where(F.col("cutoff_date") == F.lit(c))
        assert single.exceptAll(part).count() == 0 and part.exceptAll(single).count() == 0
    # Rerunning one cutoff replaces only that cutoff's rows.
    n_both = both.count()
    again = feature_job.backfill_features(spark, sf001, f"{scratch}/bf", cutoffs[:1])
    stored = spark.read.parquet(f"{scratch}/bf")
    assert stored.count() == n_both and again.count() < n_both
    with pytest.raises(f.CutoffError):
        feature_job.backfill_features(spark, sf001, f"{scratch}/bad", [dt.date(2026, 9, 20)])


def test_facts_after_cutoff_change_no_input(spark, sf001):
    w = feature_job.Warehouse(spark, sf001)
    base = f.feature_table(w.listing, w.host, w.neighbourhood, w.calendar_day, w.review, [C])
    late_review = spark.createDataFrame([(9, 1, days(3), 1, "x", 5)], SCHEMAS["review"])
    listing_id = base.first()["listing_id"]
    late_review = late_review.withColumn("listing_id", F.lit(listing_id))
    changed = f.feature_table(w.listing, w.host, w.neighbourhood, w.calendar_day, w.review.unionByName(late_review), [C])
    inputs = [c for c in base.columns if not c.startswith("future_") and c != "high_demand_proxy"]
    assert base.select(inputs).exceptAll(changed.select(inputs)).count() == 0


def test_rebuild_keeps_earlier_rows_and_hides_half_written_ones(spark, odd, scratch):
    earlier = feature_build.build_feature_dataset(spark, odd, store_root=scratch)
    store = feature_build.store_for(spark, odd, scratch)
    build = store.new_build("v1")
    store.write_dataset(earlier.limit(1), build)  # never published
    assert store.load("v1").count() == earlier.count() > 1
    later = feature_build.build_feature_dataset(spark, odd, threshold=0.5, store_root=scratch)
    assert store.metadata("v1")["threshold"] == 0.5 and set(store.load("v1").inputFiles()) == set(later.inputFiles())
    assert earlier.count() == later.count() and not set(earlier.inputFiles()) & set(later.inputFiles())


def test_published_dataset_round_trips_through_csv(spark, sf001, scratch):
    published = feature_build.build_feature_dataset(spark, sf001, store_root=f"{scratch}/fs")
    store = feature_build.store_for(spark, sf001, f"{scratch}/fs")
    assert store.metadata("v1")["row_count"] == published.count()
    csv_only = feature_build.FeatureStore(spark, f"{scratch}/csv_only")
    write_csv(published, csv_only.path("v1", "data.csv"))
    from_csv = csv_only.load("v1")
    assert from_csv.schema == published.schema
    assert from_csv.exceptAll(published).count() == 0 and published.exceptAll(from_csv).count() == 0
    assert csv_only.metadata("v1") == {}
    with pytest.raises(FileNotFoundError):
        csv_only.load("v9")


@pytest.mark.parametrize("step,count", [(1, 12), (7, 5)])
def test_running_totals_equal_expansion(spark, sf001, step, count):
    from staylens.operators import backfill

    w = feature_job.Warehouse(spark, sf001)
    cutoffs = [C - dt.timedelta(days=step * i) for i in range(count)]
    cal_a = f.calendar_labels_and_windows(w.calendar_day, cutoffs)
    cal_b = backfill.calendar_labels_and_windows_at(w.calendar_day, cutoffs)
    rev_a = f.review_features(w.review, cutoffs)
    rev_b = backfill.review_features_at(w.review, cutoffs)
    for a, b in ((cal_a, cal_b), (rev_a, rev_b)):
        assert a.count() == b.count()
        joined = a.alias("a").join(b.alias("b"), ["listing_id", "cutoff_date"])
        assert joined.count() == a.count()
        for c in a.columns[2:]:
            same = F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) | F.coalesce(
                F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) <= 1e-9, F.lit(False)
            )
            diff = joined.where(~same)
            assert diff.count() == 0, c


def test_feature_table_fills_and_drops(spark):
    listing = spark.createDataFrame(
        [(lid, 5, 1, "Entire home", "Loft", 2, 1.0, 1.0, "1 bath", None, 2, 30, True, None) for lid in (1, 2, 3)],
        SCHEMAS["listing"],
    )
    host = spark.createDataFrame([(5, "made-up digest", True)], SCHEMAS["host"])
    nbh = spark.createDataFrame([(1, "Old Mill")], SCHEMAS["neighbourhood"])
    rows = [(1, days(-3), True, 1), (1, days(3), False, 1),  # history and future
            (2, days(-3), True, 1),  # no future rows: dropped
            (3, days(3), True, 1)]  # no history rows: dropped
    review = spark.createDataFrame([(1, 2, days(-1), 7, "x", 10)], SCHEMAS["review"])
    out = f.feature_table(listing, host, nbh, cal(spark, rows), review, [C]).collect()
    assert [r["listing_id"] for r in out] == [1]
    row = out[0]
    assert row["total_reviews_before_cutoff"] == 0 and row["unique_reviewers_before_cutoff"] == 0
    assert row["days_since_last_review"] == 90 and row["avg_comment_len_before_cutoff"] is None
    assert row["max_comment_len_before_cutoff"] is None and row["host_listing_count"] == 3
    assert row["neighbourhood_name"] == "Old Mill" and row["bathrooms"] == 1.0 and row["dataset_version"] == "v1"


def test_coercion_of_text_inputs(spark):
    rows = [(1, "3", " 2.5 ", "NaN", "12.50", "2", "30", "t"), (2, "x", "abc", "1", None, "1.5", "", "maybe"),
            (3, None, None, None, "-3", "7", "9999", "FALSE")]
    df = spark.createDataFrame(
        rows,
        "listing_id long, accommodates string, bedrooms string, beds string, listing_price string, "
        "minimum_nights string, maximum_nights string, instant_bookable string",
    )
    out = {r["listing_id"]: r for r in f.coerce_listing_types(df).collect()}
    assert (out[1]["accommodates"], out[1]["bedrooms"], out[1]["beds"], out[1]["listing_price"]) == (3, 2.5, None, 12.5)
    assert out[1]["instant_bookable"] is True and out[3]["instant_bookable"] is False
    assert (out[2]["accommodates"], out[2]["bedrooms"], out[2]["instant_bookable"], out[2]["maximum_nights"]) == (None, None, None, None)
    assert out[2]["minimum_nights"] is None and out[3]["listing_price"] == -3.0 and out[3]["maximum_nights"] == 9999
