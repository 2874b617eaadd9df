"""Split, preprocessing, models, metrics and run selection, checked against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from staylens.operators import  preprocess, runs
from staylens.sources.warehouse import SCHEMAS


def labelled(spark, n=1003, positive_share=0.7, seed=3):
    rng = random.Random(seed)
    rows = [(i * 7 + 11, 1 if rng.random() < positive_share else 0, rng.random()) for i in range(n)]
    return spark.createDataFrame(rows, "listing_id long, high_demand_proxy int, score double")


def test_preprocessor_fit_on_training_rows(spark):
    train = spark.createDataFrame(
        [(1, 0, 1.0, "b"), (2, 1, 2.0, "a"), (3, 1, 3.0, "b"), (4, 0, 10.0, None), (5, 1, None, "a")],
        "listing_id long, high_demand_proxy int, x double, t string",
    )
    pre = preprocess.fit_preprocessor(train, ["x", "t"])
    assert pre.medians["x"] == 2.5
    assert pre.modes["t"] == "a" and pre.categories["t"] == ["a", "b"]
    filled = [1.0, 2.0, 3.0, 10.0, 2.5]
    assert pre.means["x"] == pytest.approx(np.mean(filled))
    assert pre.scales["x"] == pytest.approx(np.std(filled))
    unseen = spark.createDataFrame([(9, 0, None, "Zed")], "listing_id long, high_demand_proxy int, x double, t string")
    assert pre.transform(unseen).first()["features"] == pytest.approx([(2.5 - pre.means["x"]) / pre.scales["x"], 0.0, 0.0])


def _newton(X, y, w, c=1.0):
    n, d = X.shape
    Xa = np.hstack([X, np.ones((n, 1))])
    b = np.zeros(d + 1)
    s = 2 * y - 1
    for _ in range(100):
        p = 1 / (1 + np.exp(-s * (Xa @ b)))
        grad = np.r_[b[:d], 0] - c * (Xa.T @ (w * s * (1 - p)))
        hess = c * (Xa.T * (p * (1 - p) * w)) @ Xa + np.diag(np.r_[np.ones(d), 0])
        step = np.linalg.solve(hess, grad)
        b -= step
        if np.abs(step).max() < 1e-12:
            break
    return b


def _runs(spark, rows):
    runs_df = spark.createDataFrame([r[:7] for r in rows], SCHEMAS["experiment_run"])
    metrics_df = spark.createDataFrame(
        [(r[0], "f1", r[7], dt.datetime(2026, 1, 1)) for r in rows if r[7] is not None]
        + [(r[0], "roc_auc", r[8], dt.datetime(2026, 1, 1)) for r in rows if r[8] is not None],
        SCHEMAS["run_metric"],
    )
    tags_df = spark.createDataFrame(
        [(r[0], "tag", "leakage_status", r[9]) for r in rows] + [(r[0], "tag", "model_family", r[10]) for r in rows if r[10]],
        SCHEMAS["run_tag"],
    )
    return runs.run_table(runs_df, metrics_df, tags_df)


def test_selection_uses_newest_run_of_each_name(spark):
    t0 = dt.datetime(2026, 9, 1)
    rows = [
        ("a", "e", "v2", t0, None, "FINISHED", "p/a", 0.95, 0.9, "clean", "logistic_regression"),
        ("b", "e", "v2", t0 + dt.timedelta(hours=1), None, "FINISHED", "p/b", 0.80, 0.9, "clean", "logistic_regression"),
        ("c", "e", "v5", t0, None, "FINISHED", "p/c", 0.85, 0.9, "clean", None),
        ("d", "e", "v0", t0, None, "FINISHED", "p/d", 0.99, 0.99, "leaky", "logistic_regression"),
        ("f", "e", "v4_threshold_0.30", t0, None, "FINISHED", "p/f", 0.99, 0.99, "clean", "logistic_regression"),
        ("g", "e", "v1", t0, None, "FINISHED", "p/g", 0.99, 0.5, "clean", "dummy"),
    ]
    chosen = runs.select_serving_runs(_runs(spark, rows)).first()
    assert chosen["run_id"] == "c"  # the older, better v2 no longer competes
    resolved = runs.resolve_serving_runs(_runs(spark, rows)).first()
    assert resolved["run_id"] == "a" and resolved["resolved_by"] == "fallback"  # resolution keeps every run
    explicit = runs.resolve_serving_runs(_runs(spark, rows), run_id="g").first()
    assert explicit["run_id"] == "g" and explicit["resolved_by"] == "explicit"


def test_exact_medians_need_no_fine_sketch(spark, monkeypatch):
    """The sketch only says where to look, so the coarsest one gives the same medians."""
    monkeypatch.setattr(preprocess, "BRACKET_ACCURACY", 10)
    rows = spark.range(0, 4000, 1, 7).selectExpr("id * 7919 % 4001 AS a", "IF(id % 3 = 0, NULL, sqrt(id)) AS b")
    want = rows.selectExpr("percentile(a, 0.5) AS a", "percentile(b, 0.5) AS b").first().asDict()
    assert preprocess.fit_medians(rows, ["a", "b"]) == pytest.approx(want, abs=1e-12)


def test_one_fit_serves_designs_with_and_without_the_leaky_input(spark):
    rows = spark.range(40).selectExpr(
        "id AS listing_id", "CAST(id % 2 AS INT) AS high_demand_proxy", "IF(id % 5 = 0, NULL, CAST(id AS DOUBLE)) AS beds",
        "IF(id % 3 = 0, 'a', 'b') AS room_type", "id / 40 AS future_available_rate_30d",
    )
    fitted = preprocess.fit_preprocessor(rows)
    assert fitted.numeric == ["beds", preprocess.LEAKY_INPUT]
    assert fitted.without(preprocess.LEAKY_INPUT) == preprocess.fit_preprocessor(rows, ["beds", "room_type"])
