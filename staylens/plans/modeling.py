"""Model preparation, training and evaluation jobs over the published feature dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.operators import metrics
from staylens.operators import models as mops
from staylens.operators import portfolio
from staylens.operators import preprocess as pops
from staylens.operators import ranks
from staylens.operators.quality import TARGET
from staylens.operators.split import stratified_split as split_rows
from staylens.plans.feature_build import published_features


def model_inputs(spark: SparkSession, root: str, allow=()) -> DataFrame:
    return pops.select_model_inputs(published_features(spark, root), allow=allow)


def model_input_selection(spark: SparkSession, root: str) -> DataFrame:
    """listing_id, the label and the model inputs of the published dataset."""
    return model_inputs(spark, root)


def stratified_split(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Repeatable 80/20 split that keeps each label's share."""
    rows = published_features(spark, root).select("listing_id", "high_demand_proxy")
    return split_rows(rows, test_size=test_size, seed=seed).select("listing_id", "high_demand_proxy", "split")


def _fitted(spark: SparkSession, root: str, approximate: bool = False) -> tuple[DataFrame, pops.Preprocessor]:
    inputs = model_inputs(spark, root)
    return inputs, pops.fit_preprocessor(inputs, approximate=approximate)


def median_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Median fill value of each numeric model input."""
    _, pre = _fitted(spark, root)
    return spark.createDataFrame([(c, float(pre.medians[c])) for c in pre.numeric], "column_name string, fill_value double")


def approximate_median_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based median fill values, for very large training sets."""
    inputs = model_inputs(spark, root)
    numeric, _ = pops.split_kinds(inputs, pops.input_columns(inputs))
    medians = pops.fit_medians(inputs, numeric, approximate=True)
    return spark.createDataFrame([(c, float(v)) for c, v in medians.items()], "column_name string, fill_value double")


def standard_scaling(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population scale of each median-filled numeric input."""
    _, pre = _fitted(spark, root)
    return spark.createDataFrame(
        [(c, pre.means[c], pre.scales[c]) for c in pre.numeric], "column_name string, mean double, scale double"
    )


def mode_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent value of each text input."""
    _, pre = _fitted(spark, root)
    return spark.createDataFrame([(c, pre.modes[c]) for c in pre.text], "column_name string, fill_value string")


def one_hot_encoding(spark: SparkSession, root: str) -> DataFrame:
    """One indicator slot per text input category, in code-point order."""
    _, pre = _fitted(spark, root)
    rows = [(c, v, i) for c in pre.text for i, v in enumerate(pre.categories[c])]
    return spark.createDataFrame(rows, "column_name string, category string, slot int")


def design_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The dense numeric row each model trains on."""
    inputs, pre = _fitted(spark, root)
    return pre.transform(inputs).select("listing_id", "high_demand_proxy", "features")


def majority_baseline_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every row scored with the most frequent label (the floor to beat)."""
    rows = published_features(spark, root).select("listing_id", "high_demand_proxy")
    model = mops.ConstantModel(mops.majority_label(rows))
    return mops.score(model, rows).select("listing_id", "high_demand_proxy", "score", "prediction")


def _coefficients(spark: SparkSession, root: str, balanced: bool) -> DataFrame:
    inputs, pre = _fitted(spark, root)
    design = pre.transform(inputs).select("high_demand_proxy", "features").cache()
    model = mops.fit_logistic(design, balanced=balanced)
    design.unpersist()
    rows = mops.coefficient_table(model, pre.feature_names())
    return spark.createDataFrame(rows, "term string, coefficient double")


def logistic_demand_model(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the L2 logistic regression (C = 1) on all rows."""
    return _coefficients(spark, root, balanced=False)


def balanced_logistic_model(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the class-balanced L2 logistic regression on all rows."""
    return _coefficients(spark, root, balanced=True)


def split_design(spark: SparkSession, root: str, allow=()) -> tuple[DataFrame, DataFrame, pops.Preprocessor]:
    """Train and test design rows; preprocessing fitted on the training side only."""
    inputs = model_inputs(spark, root, allow=allow)
    assigned = split_rows(inputs)
    train = assigned.where(F.col("split") == "train").drop("split")
    test = assigned.where(F.col("split") == "test").drop("split")
    pre = pops.fit_preprocessor(train)
    return pre.transform(train), pre.transform(test), pre


def random_forest_demand_model(spark: SparkSession, root: str) -> DataFrame:
    """Random forest trained on the train split, scoring the test split."""
    train, test, _ = split_design(spark, root)
    model = mops.fit_random_forest(train)
    return mops.score(model, test).select("listing_id", "high_demand_proxy", "score", "prediction")


def _stand_in(spark: SparkSession, root: str) -> DataFrame:
    return metrics.stand_in_scores(published_features(spark, root))


def binary_metrics(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall and F1 of the stand-in scores."""
    return metrics.binary_metrics(_stand_in(spark, root), threshold)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of the stand-in scores."""
    return metrics.roc_auc(_stand_in(spark, root))


def confusion_matrix(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Actual against predicted counts of the stand-in scores."""
    return metrics.confusion_matrix(_stand_in(spark, root), threshold)


def classification_report(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Per-class and averaged precision, recall and F1 of the stand-in scores."""
    return metrics.classification_report(_stand_in(spark, root), threshold)


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Binary metrics of the stand-in scores at 0.30, 0.40, 0.50 and 0.60."""
    return metrics.threshold_sweep(_stand_in(spark, root))


def neighbourhood_demand_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of high-demand listings per neighbourhood in the published dataset."""
    return portfolio.neighbourhood_demand_share(published_features(spark, root))


def input_leakage_scan(spark: SparkSession, root: str, suspicious: float = 0.99) -> DataFrame:
    """How well each numeric or boolean column of the published dataset separates the label alone.

    separation is 0.5 without any signal and 1 when the column decides the label;
    from ``suspicious`` on, a column is suspected to leak it.
    """
    return leakage_scan(published_features(spark, root), suspicious)


def leakage_scan(features: DataFrame, suspicious: float = 0.99) -> DataFrame:
    """``input_leakage_scan`` of any feature rows; the area does not change with the scale of a column."""
    inputs = pops.input_columns(pops.select_model_inputs(features))
    kinds = (T.NumericType, T.BooleanType)
    columns = [f.name for f in features.schema.fields if isinstance(f.dataType, kinds) and f.name not in ("listing_id", TARGET)]
    listed = features.sparkSession.createDataFrame([(c, c in inputs) for c in columns], "column_name string, model_input boolean")
    separation = F.greatest("roc_auc", 1 - F.col("roc_auc"))
    return listed.join(ranks.columns_auc(features, columns, TARGET), "column_name", "left").select(
        "column_name",
        F.coalesce("observed_rows", F.lit(0).cast("long")).alias("observed_rows"),
        separation.alias("separation"),
        "model_input",
        F.coalesce(separation >= suspicious, F.lit(False)).alias("suspect"),
    )
