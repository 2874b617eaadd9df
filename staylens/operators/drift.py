"""How far the inputs sent in scoring requests have moved from the training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.ranks import quantile_edges

DRIFTED = 0.2  # population stability index above which an input counts as drifted
SMOOTHING = 0.5  # rows added to every bin


def population_stability(training: DataFrame, requests: DataFrame, numeric: Sequence[str], exact: Sequence[str]) -> DataFrame:
    """One row per input: column_name, training_missing_rate, request_missing_rate, psi, drifted.

    ``numeric`` inputs are binned at the deciles of their training values, ``exact``
    ones by each distinct value on either side; NULL has a bin of its own. The index
    is the sum of (q - p) ln(q / p) over all bins, empty ones included. A side without
    rows has a NULL missing rate.
    """
    edges = quantile_edges(training, numeric)

    def cell(c: str) -> Column:
        if c in exact:
            name = F.col(c).cast("string")
        else:
            value = F.col(c).cast("double")
            above = sum(((value > e).cast("int") for e in edges.get(c, [])), F.when(value.isNotNull(), 0))
            name = above.cast("string")
        return F.struct(F.lit(c).alias("column_name"), name.alias("bin"))

    columns = [*numeric, *exact]
    cells = F.explode(F.array(*[cell(c) for c in columns])).alias("cell")
    sides = training.select(cells, F.lit(1).alias("p"), F.lit(0).alias("q")).unionByName(
        requests.select(cells, F.lit(0).alias("p"), F.lit(1).alias("q"))
    )
    bins = sides.groupBy("cell.column_name", "cell.bin").agg(F.sum("p").alias("p"), F.sum("q").alias("q"))
    sizes = bins.groupBy("column_name").agg(F.sum("p").alias("p_rows"), F.sum("q").alias("q_rows"), F.count("bin").alias("values"))
    # Bins that exist whether or not a row falls in them: one up to each edge, one above the last, one for NULL.
    fixed = training.sparkSession.createDataFrame([(c, len(edges.get(c, [])) + 1 if c in numeric else None) for c in columns], "column_name string, value_bins int")
    known = sizes.join(fixed, "column_name").withColumn("bins", F.coalesce("value_bins", "values") + 1)

    def share(rows: Column, side: str) -> Column:
        return (rows + SMOOTHING) / (F.col(f"{side}_rows") + SMOOTHING * F.col("bins"))

    def term(p: Column, q: Column) -> Column:
        return (share(q, "q") - share(p, "p")) * F.log(share(q, "q") / share(p, "p"))

    missing = [F.sum(F.when(F.col("bin").isNull(), F.col(side)).otherwise(0)) for side in ("p", "q")]
    found = bins.join(F.broadcast(known), "column_name").groupBy("column_name", "p_rows", "q_rows", "bins").agg(
        F.sum(term(F.col("p"), F.col("q"))).alias("filled"), F.count(F.lit(1)).alias("seen"), missing[0].alias("p_null"), missing[1].alias("q_null")
    )
    psi = F.col("filled") + (F.col("bins") - F.col("seen")) * term(F.lit(0), F.lit(0))
    return found.select(
        "column_name",
        F.try_divide("p_null", "p_rows").alias("training_missing_rate"),
        F.try_divide("q_null", "q_rows").alias("request_missing_rate"),
        F.greatest(psi, F.lit(0.0)).alias("psi"),
    ).withColumn("drifted", F.col("psi") > DRIFTED)
