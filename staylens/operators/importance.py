"""How much a model relies on each input: what ranking quality is lost when its values are dealt out at random."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.metrics import LABEL, SCORE
from staylens.operators.models import score
from staylens.operators.preprocess import input_columns
from staylens.operators.ranks import ranked_auc, ranked_cells

DEALT_TOGETHER = 100_000  # rows of one random part, whose values are dealt out among them


def with_donors(rows: DataFrame, columns: list[str], key: str, repeats: int, seed: int) -> DataFrame:
    """Each row once for each repeat, with another row's ``columns`` as ``donor``.

    Rows are put in a random order that depends on ``seed``, the repeat and ``key``
    alone, and each one gets the values of the next. Large tables are cut into random
    parts first, so no task orders all rows. Every row is the donor of one row.
    """
    parts = max(1, math.ceil(rows.count() / DEALT_TOGETHER))
    drawn = lambda use: F.xxhash64(F.lit(seed), F.lit(use), "repeat", key)
    order = Window.partitionBy("repeat", F.pmod(drawn(0), F.lit(parts))).orderBy(drawn(1), key)
    repeated = rows.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats)))).withColumn("values", F.struct(*columns))
    following = F.coalesce(F.lead("values").over(order), F.first("values").over(order))
    return repeated.withColumn("donor", following).drop("values")


def permuted_scores(rows: DataFrame, model, pre, key: str = "listing_id", repeats: int = 5, seed: int = 42) -> DataFrame:
    """How often each score occurs when one input is dealt out anew: repeat, column_name, value, pos, neg.

    ``rows`` hold the inputs, a 0/1 label and a unique ``key``; rows without a label are
    left out. ``pos`` and ``neg`` count the labels. The model stays as it is. The scores
    of unchanged rows come once, under an empty column_name.
    """
    columns = input_columns(rows)
    dealt = with_donors(rows.where(F.col(LABEL).isNotNull()), columns, key, repeats, seed)
    names = F.array(*map(F.lit, columns))
    changed = F.when(F.col("repeat") == 1, F.concat(F.array(F.lit("")), names)).otherwise(names)
    named = dealt.withColumn("column_name", F.explode(changed))
    mixed = named.withColumns({c: F.when(F.col("column_name") == c, F.col(f"donor.{c}")).otherwise(F.col(c)) for c in columns})
    scored = score(model, pre.transform(mixed.drop("donor")))
    positive = F.col(LABEL) == 1
    return scored.groupBy("repeat", "column_name", F.col(SCORE).alias("value")).agg(F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg"))


def input_importance(scores: DataFrame) -> DataFrame:
    """One row per input in ``permuted_scores``: column_name, baseline_roc_auc, permuted_roc_auc, importance.

    An input that the model ignores has importance 0; without both labels all areas are
    NULL. The scores are read several times, so they should be stored.
    """
    trials = scores.withColumn("column_name", F.concat_ws(" ", "repeat", "column_name"))
    areas = ranked_auc(ranked_cells(trials, ["pos", "neg"])).withColumn("column_name", F.substring_index("column_name", " ", -1))
    baseline = F.max(F.when(F.col("column_name") == "", F.col("roc_auc"))).over(Window.partitionBy())  # over one row for each trial
    return (
        areas.withColumn("baseline_roc_auc", baseline)
        .where("column_name <> ''")
        .groupBy("column_name", "baseline_roc_auc")
        .agg(F.avg("roc_auc").alias("permuted_roc_auc"), F.avg(F.col("baseline_roc_auc") - F.col("roc_auc")).alias("importance"))
    )
