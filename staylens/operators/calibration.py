"""From demand scores to probabilities: the best rising map from score to observed share.

Isotonic regression pools neighbouring scores until the share of positive rows rises
from one pool to the next. Scores are reduced to their distinct values first; ranges of
them are pooled in parallel, and only the pools meet on the driver. Shares of whole
rows that rise strictly need ever larger pools, so n rows leave in the order of
n ** (2 / 3) pools at most.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.metrics import LABEL, SCORE, STAND_IN_SQL


def fit_calibration(scored: DataFrame, label: str = LABEL, score: str = SCORE) -> tuple[IsotonicRegressionModel | None, DataFrame]:
    """The fitted map and its table: score_from, score_to, listings, high_demand, calibrated.

    The table has one row for each calibrated value, with the range of scores that have
    it and the rows and positive rows in that range. Rows without a score (NULL or NaN)
    or without a label are left out; if none remain, there is no map and the table is empty.
    """
    usable = scored.where(F.col(score).isNotNull() & ~F.isnan(score) & F.col(label).isNotNull())
    values = usable.groupBy((F.col(score) + F.lit(0.0)).alias("score")).agg(  # so that -0.0 is 0.0
        F.count(F.lit(1)).alias("listings"), F.count_if(F.col(label) == 1).alias("high_demand")
    )
    share = F.col("high_demand") / F.col("listings")
    values = values.withColumn("share", share).withColumn("weight", F.col("listings").cast("double")).cache()
    if values.isEmpty():
        model, pooled = None, values.withColumn("prediction", F.col("share"))
    else:
        model = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="weight").fit(values)
        pooled = model.transform(values)
    both = [F.sum(c).alias(c) for c in ("listings", "high_demand")]
    pools = pooled.groupBy("prediction").agg(F.min("score").alias("score_from"), F.max("score").alias("score_to"), *both)
    # Equal shares that rounding kept apart become one value here.
    exact = pools.groupBy(share.alias("calibrated")).agg(F.min("score_from").alias("score_from"), F.max("score_to").alias("score_to"), *both)
    return model, exact.select("score_from", "score_to", "listings", "high_demand", "calibrated")


def calibrate(scored: DataFrame, model: IsotonicRegressionModel, score: str = SCORE) -> DataFrame:
    """``scored`` with a column ``calibrated``: the map's value at each score, NULL without a score.

    Between two ranges of scores the value is interpolated; beyond the outermost ones it stays.
    """
    known = F.when(~F.isnan(score), F.col(score).cast("double"))
    mapped = model.copy().setFeaturesCol("_known_score").setPredictionCol("_mapped_score")
    filled = scored.withColumn("_known_score", F.coalesce(known, F.lit(0.0)))
    return mapped.transform(filled).withColumn("calibrated", F.when(known.isNotNull(), F.col("_mapped_score"))).drop("_known_score", "_mapped_score")


# The greatest, over all starts up to a score, of the least share over all ends from it on.
SCORE_CALIBRATION_SQL = f"""
WITH v AS (SELECT s, count(*) AS n, count(*) FILTER (WHERE y = 1) AS p FROM ({STAND_IN_SQL}) WHERE s IS NOT NULL AND y IS NOT NULL GROUP BY s),
     c AS (SELECT row_number() OVER w AS i, s, n, p, sum(n) OVER w AS upto_n, sum(p) OVER w AS upto_p FROM v WINDOW w AS (ORDER BY s)),
     spans AS (SELECT a.i AS first, b.i AS last, (b.upto_p - a.upto_p + a.p)::DOUBLE / (b.upto_n - a.upto_n + a.n) AS share
               FROM c a JOIN c b ON a.i <= b.i),
     least AS (SELECT first, last AS i, min(share) OVER (PARTITION BY first ORDER BY last DESC) AS share FROM spans),
     best AS (SELECT i, max(share) AS share FROM least GROUP BY i)
SELECT min(s) AS score_from, max(s) AS score_to, sum(n)::BIGINT AS listings, sum(p)::BIGINT AS high_demand, share AS calibrated
FROM c JOIN best USING (i) GROUP BY share
"""
