"""Batch scoring of logged requests and of the published feature rows.

Requests: bodies are split into records, each request id is processed once
(its earliest delivery), records are validated, accepted ones are typed and
scored with the serving model, rejected ones keep their reasons. Accepted
predictions and rejected records go to separate outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.operators import importance
from staylens.operators import models as mops
from staylens.operators import preprocess as pops
from staylens.operators import requests as rq
from staylens.operators.drift import population_stability
from staylens.operators.split import stratified_split
from staylens.plans.experiments import serving_model
from staylens.plans.feature_build import published_features
from staylens.session import run_dir
from staylens.sources.warehouse import Warehouse

THRESHOLD = 0.5
POSITIVE = "high_demand_proxy"
NEGATIVE = "not_high_demand_proxy"

def score_request_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of each logged request body (re-sent requests kept)."""
    return rq.request_records(Warehouse(spark, root).score_request)


def validated_records(requests: DataFrame) -> DataFrame:
    """Records of first deliveries with their reasons and acceptance."""
    return rq.validate_records(rq.request_records(rq.first_delivery(requests)))


def score_request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject every logged record, with sorted reasons."""
    checked = validated_records(Warehouse(spark, root).score_request)
    return checked.select("request_id", "record_index", "accepted", "reasons")


def predictions(model, pre, scored_input: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Model scores as prediction, label, probability and threshold columns."""
    out = mops.score(model, pre.transform(scored_input), threshold)
    return (
        out.withColumn("probability", F.col("score"))
        .withColumn("prediction_label", F.when(F.col("prediction") == 1, POSITIVE).otherwise(NEGATIVE))
        .withColumn("threshold", F.lit(float(threshold)))
    )


def score_records(checked: DataFrame, model, pre, threshold: float = THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """(accepted predictions, rejected records) from validated records."""
    accepted = rq.typed_record(checked.where(F.col("accepted")))
    scored = predictions(model, pre, accepted, threshold).select(
        "request_id",
        "record_index",
        F.lit("accepted").alias("status"),
        F.array().cast("array<string>").alias("reasons"),
        "prediction",
        "prediction_label",
        "probability",
        "threshold",
    )
    rejected = checked.where(~F.col("accepted")).select(
        "request_id",
        "record_index",
        F.lit("rejected").alias("status"),
        "reasons",
        F.lit(None).cast("int").alias("prediction"),
        F.lit(None).cast("string").alias("prediction_label"),
        F.lit(None).cast("double").alias("probability"),
        F.lit(None).cast("double").alias("threshold"),
    )
    return scored, rejected


def run_batch_scoring(
    spark: SparkSession, root: str, out_root: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Score the request log once; write accepted and quarantined records apart.

    The serving model is loaded once, and records are validated once: both
    outputs are made from the stored result. Returns the union of both outputs.
    """
    model, pre, _, _ = serving_model(spark, root)
    validated_records(Warehouse(spark, root).score_request).write.parquet(f"{out_root}/validated")
    checked = spark.read.parquet(f"{out_root}/validated")
    accepted, rejected = score_records(checked, model, pre, threshold)
    accepted.write.parquet(f"{out_root}/accepted")
    rejected.write.parquet(f"{out_root}/quarantine")
    return spark.read.parquet(f"{out_root}/accepted").unionByName(spark.read.parquet(f"{out_root}/quarantine"))


def batch_request_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score the logged requests with the serving model, quarantining rejects."""
    return run_batch_scoring(spark, root, run_dir(spark, "request_scoring"))


def request_responses(checked: DataFrame, model, pre, threshold: float = THRESHOLD) -> DataFrame:
    """One response per request from its validated records: all of them scored, or none.

    status_code is 200 with a prediction per record, or 422 with every reason if any
    record is rejected or the body cannot be read. A request has a bounded number of
    records, so its answer is gathered in one row.
    """
    whole = F.min("accepted").over(Window.partitionBy("request_id"))
    scored, refused = score_records(checked.withColumn("accepted", whole), model, pre, threshold)
    answered = F.col("status") == "accepted"
    prediction = F.struct("prediction", "prediction_label", "probability", "threshold")
    reasons = F.transform("reasons", lambda r: F.struct(F.col("record_index"), r.alias("reason")))
    by_request = scored.unionByName(refused).groupBy("request_id").agg(
        F.when(F.min(answered), 200).otherwise(422).alias("status_code"),
        F.array_sort(F.collect_list(F.when(answered, F.struct("record_index", prediction.alias("p"))))).alias("found"),
        F.array_sort(F.flatten(F.collect_list(reasons))).alias("errors"),
    )
    predictions_in_order = F.transform("found", lambda x: x["p"])
    return by_request.select("request_id", "status_code", F.size("found").alias("prediction_count"), predictions_in_order.alias("predictions"), "errors")


def scoring_responses(spark: SparkSession, root: str) -> DataFrame:
    """Answer each logged request once, refusing a whole batch for one bad record."""
    model, pre, _, _ = serving_model(spark, root)
    out = run_dir(spark, "request_responses")
    validated_records(Warehouse(spark, root).score_request).write.parquet(out)
    return request_responses(spark.read.parquet(out), model, pre)


def serving_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift of each model input between the published dataset and the accepted request records."""
    published = published_features(spark, root)
    training = pops.select_model_inputs(published)
    numeric, text = pops.split_kinds(training, pops.input_columns(training))
    flags = [f.name for f in published.schema.fields if isinstance(f.dataType, T.BooleanType)]
    out = run_dir(spark, "request_inputs")  # stored, since each input is looked at many times
    validated_records(Warehouse(spark, root).score_request).write.parquet(f"{out}/validated")
    rq.typed_record(spark.read.parquet(f"{out}/validated").where("accepted")).write.parquet(f"{out}/typed")
    return population_stability(training, spark.read.parquet(f"{out}/typed"), [c for c in numeric if c not in flags], [*text, *flags])


def listing_demand_scores(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """Score every published feature row with the serving model, in one batch.

    Writes the scores keyed by listing_id and cutoff date, partitioned by
    cutoff date, and returns them.
    """
    model, pre, _, _ = serving_model(spark, root)
    rows = published_features(spark, root)
    inputs = rows.select(
        "listing_id", "cutoff_date", *[F.col(c).cast("double").alias(c) if c in ("instant_bookable", "is_superhost") else F.col(c)
                                       for c in rows.columns if c not in ("listing_id", "cutoff_date")]
    )
    scored = predictions(model, pre, inputs, threshold).select(
        "listing_id", "cutoff_date", "prediction", "prediction_label", "probability", "threshold"
    )
    out = run_dir(spark, "listing_scores")
    scored.write.partitionBy("cutoff_date").parquet(out)
    return spark.read.parquet(out).select("listing_id", "prediction", "prediction_label", "probability", "threshold")


def input_importance(spark: SparkSession, root: str, repeats: int = 5, seed: int = 42) -> DataFrame:
    """How much ranking quality the serving model loses on the test side when one input is scrambled."""
    model, pre, _, _ = serving_model(spark, root)
    test = stratified_split(pops.select_model_inputs(published_features(spark, root))).where("split = 'test'").drop("split")
    out = run_dir(spark, "input_importance")
    importance.permuted_scores(test, model, pre, repeats=repeats, seed=seed).write.parquet(out)
    return importance.input_importance(spark.read.parquet(out))
