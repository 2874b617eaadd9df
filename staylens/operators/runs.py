"""Comparing stored runs, choosing the serving run and resolving what to load.

A run's metric is its latest logged value for the key (ties: larger value);
its tags are the ``kind = 'tag'`` rows. Both are folded into one row per run
with conditional aggregates, so a run table never needs a pivot shuffle per
key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRIC_KEYS = ["accuracy", "precision", "recall", "f1", "roc_auc"]
TAG_KEYS = ["leakage_status", "model_family", "selected_for_serving", "production_candidate"]
FALLBACK_WINDOW = 20


def latest_metrics(run_metric: DataFrame) -> DataFrame:
    """One row per run: the latest value of each standard metric."""
    latest = run_metric.groupBy("run_id", "key").agg(
        F.max_by("value", F.struct("logged_at", "value")).alias("value")
    )
    return latest.groupBy("run_id").agg(
        *[F.max(F.when(F.col("key") == k, F.col("value"))).alias(k) for k in METRIC_KEYS]
    )


def run_tags(run_tag: DataFrame) -> DataFrame:
    """One row per run: the values of the tags that selection and serving read."""
    tags = run_tag.where(F.col("kind") == "tag")
    return tags.groupBy("run_id").agg(*[F.max(F.when(F.col("key") == k, F.col("value"))).alias(k) for k in TAG_KEYS])


def run_table(runs: DataFrame, run_metric: DataFrame, run_tag: DataFrame) -> DataFrame:
    """Runs with their latest metrics and tags."""
    return runs.join(latest_metrics(run_metric), "run_id", "left").join(run_tags(run_tag), "run_id", "left")


def compare_runs(table: DataFrame, experiment: str | None = None) -> DataFrame:
    """Name, leakage status, model family and five metrics per run, newest first."""
    rows = table if experiment is None else table.where(F.col("experiment_name") == experiment)
    return rows.select(
        "run_id", "experiment_name", "run_name", "start_time", "leakage_status", "model_family", *METRIC_KEYS
    ).orderBy(F.col("start_time").desc(), F.col("run_id").asc())


def _eligible() -> F.Column:
    return (
        (F.col("leakage_status") == "clean")
        & F.col("f1").isNotNull()
        & ~F.col("model_family").eqNullSafe("dummy")
        & ~F.col("run_name").startswith("v4_threshold")
    )


def select_serving_runs(table: DataFrame) -> DataFrame:
    """Per experiment, the best clean non-baseline run by F1, then ROC AUC.

    Only the newest run of each (experiment, run name) competes. Remaining
    ties go to the newest start, then the smallest run id. Each window holds
    one experiment's runs.
    """
    eligible = table.where(_eligible())
    newest = Window.partitionBy("experiment_name", "run_name").orderBy(F.col("start_time").desc(), F.col("run_id").asc())
    latest = eligible.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1)
    best = Window.partitionBy("experiment_name").orderBy(
        F.col("f1").desc(), F.col("roc_auc").desc_nulls_last(), F.col("start_time").desc(), F.col("run_id").asc()
    )
    return (
        latest.withColumn("_n", F.row_number().over(best))
        .where(F.col("_n") == 1)
        .select("experiment_name", "run_id", "run_name", "model_family", "f1", "roc_auc")
    )


def serving_tag_rows(chosen: DataFrame) -> list[tuple]:
    """The tag rows that mark chosen runs for serving."""
    out = []
    for r in chosen.select("run_id").collect():
        out.append((r["run_id"], "tag", "selected_for_serving", "true"))
        out.append((r["run_id"], "tag", "production_candidate", "true"))
    return out


def resolve_serving_runs(table: DataFrame, run_id: str | None = None) -> DataFrame:
    """Per experiment, the run a scoring service should load.

    Order: F1 descending (missing last), newest start, run id. The explicit
    ``run_id`` wins when it belongs to the experiment; else the first run
    tagged both selected_for_serving and production_candidate; else, among
    the first 20 clean runs, the first that is not a baseline or threshold
    variant and has an F1. The 20-run cut is taken before those exclusions.
    """
    order = [F.col("f1").desc_nulls_last(), F.col("start_time").desc(), F.col("run_id").asc()]
    ranked = table.withColumn("_rank", F.row_number().over(Window.partitionBy("experiment_name").orderBy(*order)))
    clean = F.col("leakage_status") == "clean"
    clean_rank = F.row_number().over(Window.partitionBy("experiment_name", clean).orderBy(*order))
    ranked = ranked.withColumn("_clean_rank", F.when(clean, clean_rank))
    explicit = F.lit(False) if run_id is None else (F.col("run_id") == F.lit(run_id))
    tagged = (F.col("selected_for_serving") == "true") & (F.col("production_candidate") == "true")
    fallback = (
        (F.col("_clean_rank") <= FALLBACK_WINDOW)
        & ~F.col("model_family").eqNullSafe("dummy")
        & ~F.col("run_name").startswith("v4_threshold")
        & F.col("f1").isNotNull()
    )
    priority = F.when(explicit, 0).when(tagged, 1).when(fallback, 2)
    candidates = ranked.withColumn("_priority", priority).where(F.col("_priority").isNotNull())
    pick = candidates.groupBy("experiment_name").agg(
        F.min_by(
            F.struct("run_id", "run_name", "model_path", "f1", "_priority"), F.struct("_priority", "_rank")
        ).alias("p")
    )
    labels = F.element_at(F.array(F.lit("explicit"), F.lit("tagged"), F.lit("fallback")), F.col("p._priority") + 1)
    return pick.select(
        "experiment_name",
        F.col("p.run_id").alias("run_id"),
        F.col("p.run_name").alias("run_name"),
        F.col("p.model_path").alias("model_path"),
        F.col("p.f1").alias("f1"),
        labels.alias("resolved_by"),
    )


# Equivalent SQL (DuckDB dialect) for the run-store queries over the stored tables.
_RUN_TABLE_SQL = """
WITH lm AS (
  SELECT run_id, key, arg_max(value, (logged_at, value)) AS value FROM run_metric GROUP BY run_id, key
), m AS (
  SELECT run_id,
         max(value) FILTER (WHERE key = 'accuracy') AS accuracy,
         max(value) FILTER (WHERE key = 'precision') AS precision,
         max(value) FILTER (WHERE key = 'recall') AS recall,
         max(value) FILTER (WHERE key = 'f1') AS f1,
         max(value) FILTER (WHERE key = 'roc_auc') AS roc_auc
  FROM lm GROUP BY run_id
), t AS (
  SELECT run_id,
         max(value) FILTER (WHERE key = 'leakage_status') AS leakage_status,
         max(value) FILTER (WHERE key = 'model_family') AS model_family,
         max(value) FILTER (WHERE key = 'selected_for_serving') AS selected_for_serving,
         max(value) FILTER (WHERE key = 'production_candidate') AS production_candidate
  FROM run_tag WHERE kind = 'tag' GROUP BY run_id
)
SELECT r.*, m.accuracy, m.precision, m.recall, m.f1, m.roc_auc,
       t.leakage_status, t.model_family, t.selected_for_serving, t.production_candidate
FROM experiment_run r LEFT JOIN m USING (run_id) LEFT JOIN t USING (run_id)
"""

RUN_COMPARISON_SQL = f"""
SELECT run_id, experiment_name, run_name, start_time, leakage_status, model_family,
       accuracy, precision, recall, f1, roc_auc
FROM ({_RUN_TABLE_SQL})
ORDER BY start_time DESC, run_id ASC
"""

SERVING_RUN_SELECTION_SQL = f"""
WITH e AS (
  SELECT * FROM ({_RUN_TABLE_SQL})
  WHERE leakage_status = 'clean' AND f1 IS NOT NULL
    AND model_family IS DISTINCT FROM 'dummy' AND NOT starts_with(run_name, 'v4_threshold')
), n AS (
  SELECT *, row_number() OVER (PARTITION BY experiment_name, run_name ORDER BY start_time DESC, run_id) AS k FROM e
), b AS (
  SELECT *, row_number() OVER (PARTITION BY experiment_name
         ORDER BY f1 DESC, roc_auc DESC NULLS LAST, start_time DESC, run_id) AS k2 FROM n WHERE k = 1
)
SELECT experiment_name, run_id, run_name, model_family, f1, roc_auc FROM b WHERE k2 = 1
"""

SERVING_RUN_RESOLUTION_SQL = f"""
WITH t AS (SELECT * FROM ({_RUN_TABLE_SQL})),
r AS (
  SELECT *, row_number() OVER (PARTITION BY experiment_name ORDER BY f1 DESC NULLS LAST, start_time DESC, run_id) AS rk,
         CASE WHEN leakage_status = 'clean' THEN row_number() OVER (
              PARTITION BY experiment_name, leakage_status = 'clean'
              ORDER BY f1 DESC NULLS LAST, start_time DESC, run_id) END AS crk
  FROM t
), c AS (
  SELECT *, CASE WHEN selected_for_serving = 'true' AND production_candidate = 'true' THEN 1
                 WHEN crk <= 20 AND model_family IS DISTINCT FROM 'dummy'
                      AND NOT starts_with(run_name, 'v4_threshold') AND f1 IS NOT NULL THEN 2 END AS pr
  FROM r
), p AS (
  SELECT *, row_number() OVER (PARTITION BY experiment_name ORDER BY pr, rk) AS k FROM c WHERE pr IS NOT NULL
)
SELECT experiment_name, run_id, run_name, model_path, f1,
       CASE pr WHEN 1 THEN 'tagged' ELSE 'fallback' END AS resolved_by
FROM p WHERE k = 1
"""
