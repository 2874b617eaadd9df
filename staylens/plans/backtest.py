"""Test the demand model forward in time: train on past cutoffs, judge at the next one."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import features as fops
from staylens.operators import metrics
from staylens.operators import models as mops
from staylens.operators import preprocess as pops
from staylens.operators.quality import TARGET, unusable_columns
from staylens.plans.feature_build import MAX_MISSING
from staylens.plans.features import backfill_features
from staylens.session import run_dir
from staylens.sources.warehouse import Warehouse

STEP_DAYS = 30  # the length of a label window, so labels of one cutoff end where the next begins
MAX_PARALLEL_FITS = 4

RESULT = (
    "test_cutoff date, train_rows bigint, test_rows bigint, test_positive_share double, baseline_accuracy double, "
    "accuracy double, precision double, recall double, f1 double, roc_auc double"
)


def rolling_cutoffs(days: dict[str, dt.date], past: int = fops.PAST_DAYS, step: int = STEP_DAYS) -> list[dt.date]:
    """The last cutoff the calendar allows and every ``step`` days before it with a whole history, oldest first."""
    cutoff = fops.resolve_cutoff(days, past)["cutoff_date"]
    room = (cutoff - days["calendar_min_date"]).days - past
    return [cutoff - dt.timedelta(days=step * k) for k in range(room // step, -1, -1)]


def judge_cutoff(rows: DataFrame, cutoff: dt.date) -> tuple:
    """Fit on all rows before ``cutoff`` and score those at it; one row of ``RESULT``.

    Usable columns, preprocessing and model come from the training rows alone.
    """
    train, test = rows.where(F.col("cutoff_date") < F.lit(cutoff)), rows.where(F.col("cutoff_date") == F.lit(cutoff))
    train_inputs = pops.select_model_inputs(train.drop(*unusable_columns(train, MAX_MISSING)))
    pre = pops.fit_preprocessor(train_inputs)
    design = pre.transform(train_inputs).select(TARGET, "features").cache()
    model, majority = mops.fit_logistic(design), mops.majority_label(design)
    train_rows = design.count()
    design.unpersist()
    scored = mops.score(model, pre.transform(pops.select_model_inputs(test))).select(TARGET, "score").cache()
    quality = metrics.binary_metrics(scored).first()
    auc = metrics.roc_auc(scored).first()["roc_auc"]
    counts = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(TARGET).alias("share")).first()
    scored.unpersist()
    share = counts["share"]
    baseline = None if share is None else share if majority == 1 else 1 - share
    return (cutoff, train_rows, counts["n"], share, baseline, *[quality[m] for m in ("accuracy", "precision", "recall", "f1")], auc)


def rolling_origin_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Quality of the logistic demand model at each cutoff when trained on all earlier ones.

    Feature rows of all cutoffs are built in one job and stored.
    """
    cutoffs = rolling_cutoffs(fops.calendar_range(Warehouse(spark, root).calendar_day))
    out = run_dir(spark, "backtest")
    rows = backfill_features(spark, root, out, cutoffs)
    with ThreadPoolExecutor(MAX_PARALLEL_FITS) as pool:
        results = list(pool.map(lambda c: judge_cutoff(rows, c), cutoffs[1:]))
    return spark.createDataFrame(results, RESULT)
