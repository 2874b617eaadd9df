"""Fitting, storing and applying the map from demand scores to probabilities."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession

from staylens.operators import calibration as ops
from staylens.operators.metrics import stand_in_scores
from staylens.plans.feature_build import published_features
from staylens.session import job_dir, path_key
from staylens.sources.summary_store import SnapshotStore


def calibration_store(spark: SparkSession, root: str) -> SnapshotStore:
    """The maps fitted for the tables below ``root``; each has its own folder."""
    return SnapshotStore(spark, job_dir(spark, "score_calibration", path_key(root)))


def publish_calibration(store: SnapshotStore, scored: DataFrame) -> DataFrame:
    """Fit a map on ``scored``, store it and make it the current one; returns its table.

    Without a scored and labelled row nothing is published: the map in force stays.
    """
    model, table = ops.fit_calibration(scored)
    if model is None:
        return table
    path = store.new_snapshot_path()
    table.coalesce(1).write.parquet(f"{path}/table")
    model.save(f"{path}/model")
    store.append_log(path, True, "score calibration")
    return store.read_snapshot(f"{path}/table")


def calibrated_scores(store: SnapshotStore, scored: DataFrame) -> DataFrame:
    """``scored`` with the probability that the current map gives each score, as ``calibrated``."""
    path = store.latest()
    if path is None:
        raise FileNotFoundError(f"no calibration has been published below {store.root}")
    return ops.calibrate(scored, IsotonicRegressionModel.load(f"{path}/model"))


def demand_score_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Publish the map from demand scores to observed shares of high demand, one row per value."""
    return publish_calibration(calibration_store(spark, root), stand_in_scores(published_features(spark, root)))
