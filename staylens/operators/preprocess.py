"""Model-input selection and the fitted preprocessing that builds the design matrix.

Statistics are fitted on training rows only, each as one Spark aggregation,
and the fitted values (a few numbers per column, one list of categories per
text column) are kept in a small ``Preprocessor``. Its ``features`` column is
a plain Spark expression: median fill, standard scaling and one-hot
indicators, evaluated inside whole-stage code generation, in batch or in a
stream, with no Python in the row path.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.operators.features import FEATURE_TABLE_SQL
from staylens.operators.quality import LABEL_COLUMNS, TARGET

TEXT_INPUTS = ("room_type", "property_type", "neighbourhood_name")
LEAKY_INPUT = "future_available_rate_30d"

# Sketches that only bracket an exact median may be coarse: one task merges those of all
# tasks, which takes time by their size. About 4 in BRACKET_ACCURACY values are then ranked.
BRACKET_ACCURACY = 5_000


def select_model_inputs(df: DataFrame, target: str = TARGET, allow: Sequence[str] = ()) -> DataFrame:
    """listing_id and the target, then every model input in dataset order.

    Excluded from the inputs: cutoff_date, dataset_version and the three
    future_* label columns. Booleans become doubles. ``allow`` may add
    ``future_available_rate_30d`` back as the last input, only for a
    deliberately leaky run.
    """
    if target not in df.columns:
        raise ValueError(f"the target column {target!r} is missing")
    excluded = {"listing_id", "cutoff_date", "dataset_version", *LABEL_COLUMNS}
    inputs = [c for c in df.columns if c not in excluded]
    inputs += [c for c in allow if c == LEAKY_INPUT and c in df.columns]
    types = {f.name: f.dataType for f in df.schema.fields}

    def as_input(c: str) -> Column:
        if isinstance(types[c], T.BooleanType):
            return F.col(c).cast("double").alias(c)
        return F.col(c)

    return df.select("listing_id", target, *[as_input(c) for c in inputs])


def input_columns(df: DataFrame, target: str = TARGET) -> list[str]:
    return [c for c in df.columns if c not in ("listing_id", target, "split")]


def split_kinds(df: DataFrame, inputs: Sequence[str]) -> tuple[list[str], list[str]]:
    """(numeric inputs, text inputs) in input order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    text = [c for c in inputs if isinstance(types[c], T.StringType)]
    return [c for c in inputs if c not in text], text


def _finite(c: str) -> Column:
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


@dataclass
class Preprocessor:
    numeric: list[str] = field(default_factory=list)
    medians: dict[str, float] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)
    text: list[str] = field(default_factory=list)
    modes: dict[str, str] = field(default_factory=dict)
    categories: dict[str, list[str]] = field(default_factory=dict)

    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for c in self.text:
            names += [f"{c}={v}" for v in self.categories.get(c, [])]
        return names

    def without(self, c: str) -> "Preprocessor":
        """The same fit for a design that lacks the numeric input ``c``."""
        rest = lambda values: {k: v for k, v in values.items() if k != c}
        numeric = [k for k in self.numeric if k != c]
        return replace(self, numeric=numeric, medians=rest(self.medians), means=rest(self.means), scales=rest(self.scales))

    def filled(self, c: str) -> Column:
        return F.coalesce(_finite(c), F.lit(float(self.medians[c])))

    def features(self) -> Column:
        """The design row: scaled numeric inputs, then one indicator per category."""
        parts = [(self.filled(c) - F.lit(self.means[c])) / F.lit(self.scales[c]) for c in self.numeric]
        for c in self.text:
            value = F.coalesce(F.col(c), F.lit(self.modes.get(c)))
            parts += [F.when(value == F.lit(v), 1.0).otherwise(0.0) for v in self.categories.get(c, [])]
        return F.array(*[p.cast("double") for p in parts])

    def transform(self, df: DataFrame, out: str = "features") -> DataFrame:
        return df.withColumn(out, self.features())

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "Preprocessor":
        return cls(**json.loads(text))


def fit_medians(train: DataFrame, numeric: Sequence[str], approximate: bool = False, accuracy: int = 100_000) -> dict[str, float]:
    """Median of the non-null training values of each numeric input (one aggregation).

    The approximate form keeps a fixed-size sketch per column (rank error
    1/accuracy). Exact medians interpolate between the two middle values; a coarser sketch
    then only brackets the middle, and the few values inside the brackets are counted
    and ranked, so no task holds all values of a column.
    """
    if not numeric:
        return {}
    if not approximate:
        accuracy = BRACKET_ACCURACY
    shares = [0.5] if approximate else [0.5 - 2 / accuracy, 0.5 + 2 / accuracy]
    row = train.agg(*[F.percentile_approx(_finite(c), shares, accuracy).alias(c) for c in numeric]).first()
    found = {c: row[c] for c in numeric if row[c] is not None}
    if approximate:
        return {c: float(v[0]) for c, v in found.items()}
    return _middle_values(train, found) if found else {}


def _middle_values(train: DataFrame, brackets: dict[str, list[float]]) -> dict[str, float]:
    """Exact medians of columns whose middle values lie between the given bounds."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), _bracketed(c, lo, hi).alias("v")) for c, (lo, hi) in brackets.items()]))
    # Values outside a bracket are only counted: below it as -inf, above it as inf.
    counts = train.select(cells.alias("x")).where("x.v is not null").groupBy("x.c", "x.v").agg(F.count(F.lit(1)).alias("n"))
    by_column = Window.partitionBy("c")
    upto = F.sum("n").over(by_column.orderBy("v"))
    ranked = counts.withColumns({"upto": upto, "total": F.sum("n").over(by_column)})
    holds = lambda rank: (F.col("upto") > rank) & (F.col("upto") - F.col("n") <= rank)
    low, high = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)
    middle = ranked.groupBy("c").agg(F.max(F.when(holds(low), F.col("v"))).alias("a"), F.max(F.when(holds(high), F.col("v"))).alias("b"))
    return {r["c"]: r["a"] + (r["b"] - r["a"]) * 0.5 for r in middle.collect()}


def _bracketed(c: str, lo: float, hi: float) -> Column:
    v = _finite(c)
    return F.when(v < lo, float("-inf")).when(v > hi, float("inf")).otherwise(v)


def fit_scaling(train: DataFrame, medians: dict[str, float]) -> tuple[dict[str, float], dict[str, float]]:
    """Mean and population standard deviation (1 when 0) of each median-filled input."""
    if not medians:
        return {}, {}
    aggs = []
    for c, m in medians.items():
        filled = F.coalesce(_finite(c), F.lit(float(m)))
        aggs += [F.avg(filled).alias(f"m__{c}"), F.stddev_pop(filled).alias(f"s__{c}")]
    row = train.agg(*aggs).first()
    means = {c: float(row[f"m__{c}"]) for c in medians}
    scales = {c: (float(row[f"s__{c}"]) if row[f"s__{c}"] else 1.0) for c in medians}
    return means, scales


def text_value_counts(train: DataFrame, text: Sequence[str]) -> DataFrame:
    """(column_name, value, count) of non-null training values of each text input."""
    stack = ", ".join(f"'{c}', `{c}`" for c in text)
    long = train.selectExpr(f"stack({len(text)}, {stack}) AS (column_name, value)")
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def fit_modes_and_categories(train: DataFrame, text: Sequence[str]) -> tuple[dict[str, str], dict[str, list[str]]]:
    """Most frequent value (smallest on a tie) and sorted categories of each text input.

    One aggregation gives the per-value counts; its rows (one per category)
    are the fitted vocabulary and are gathered on the driver. Values compare
    by code point, so case, spaces and accents make distinct categories.
    """
    if not text:
        return {}, {}
    by_column: dict[str, list[tuple[str, int]]] = {c: [] for c in text}
    for r in text_value_counts(train, text).collect():
        by_column[r["column_name"]].append((r["value"], r["count"]))
    # Python orders strings by code point, as Spark does.
    modes = {c: min(vals, key=lambda vn: (-vn[1], vn[0]))[0] for c, vals in by_column.items() if vals}
    categories = {c: sorted(v for v, _ in vals) for c, vals in by_column.items() if vals}
    return modes, categories


def fit_preprocessor(train: DataFrame, inputs: Sequence[str] | None = None, approximate: bool = False) -> Preprocessor:
    """Fit median fill and scaling (numeric) and mode fill and one-hot (text) on ``train``.

    Numeric inputs without any training value are left out, as are text
    inputs without any category.
    """
    inputs = list(inputs) if inputs is not None else input_columns(train)
    numeric, text = split_kinds(train, inputs)
    medians = fit_medians(train, numeric, approximate)
    means, scales = fit_scaling(train, medians)
    modes, categories = fit_modes_and_categories(train, text)
    return Preprocessor(
        numeric=[c for c in numeric if c in medians],
        medians=medians,
        means=means,
        scales=scales,
        text=[c for c in text if c in categories],
        modes=modes,
        categories=categories,
    )



# Equivalent SQL (DuckDB dialect) for input selection and the fitted
# preprocessing over all published feature rows.
_NUMERIC_INPUTS = [
    "accommodates", "bedrooms", "beds", "bathrooms", "listing_price", "minimum_nights", "maximum_nights",
    "instant_bookable", "is_superhost", "host_listing_count", "available_days_last_90d", "available_rate_last_90d",
    "avg_minimum_nights_calendar_last_90d", "avg_maximum_nights_calendar_last_90d", "available_days_last_30d",
    "available_rate_last_30d", "avg_minimum_nights_calendar_last_30d", "avg_maximum_nights_calendar_last_30d",
    "total_reviews_before_cutoff", "unique_reviewers_before_cutoff", "avg_comment_len_before_cutoff",
    "max_comment_len_before_cutoff", "days_since_last_review",
]

MODEL_INPUT_SELECTION_SQL = f"""
SELECT listing_id, high_demand_proxy, room_type, property_type, accommodates, bedrooms, beds, bathrooms,
       listing_price, minimum_nights, maximum_nights, CAST(instant_bookable AS DOUBLE) AS instant_bookable,
       CAST(is_superhost AS DOUBLE) AS is_superhost, neighbourhood_name, host_listing_count,
       available_days_last_90d, available_rate_last_90d, avg_minimum_nights_calendar_last_90d,
       avg_maximum_nights_calendar_last_90d, available_days_last_30d, available_rate_last_30d,
       avg_minimum_nights_calendar_last_30d, avg_maximum_nights_calendar_last_30d, total_reviews_before_cutoff,
       unique_reviewers_before_cutoff, avg_comment_len_before_cutoff, max_comment_len_before_cutoff,
       days_since_last_review
FROM ({FEATURE_TABLE_SQL})
"""

_INPUTS = f"m AS ({MODEL_INPUT_SELECTION_SQL})"

MEDIAN_IMPUTATION_SQL = f"WITH {_INPUTS} SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, median(CAST({c} AS DOUBLE))::DOUBLE AS fill_value FROM m" for c in _NUMERIC_INPUTS
) + ") WHERE fill_value IS NOT NULL"

STANDARD_SCALING_SQL = f"WITH {_INPUTS} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, avg(x)::DOUBLE AS mean,
       CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END::DOUBLE AS scale
FROM (SELECT coalesce(CAST({c} AS DOUBLE), (SELECT median(CAST({c} AS DOUBLE)) FROM m)) AS x FROM m)"""
    for c in _NUMERIC_INPUTS
)

MODE_IMPUTATION_SQL = f"WITH {_INPUTS} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
       (SELECT {c} FROM m WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} ASC LIMIT 1) AS fill_value"""
    for c in TEXT_INPUTS
)

ONE_HOT_ENCODING_SQL = f"WITH {_INPUTS} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, v AS category, (row_number() OVER (ORDER BY v) - 1)::INT AS slot
FROM (SELECT DISTINCT {c} AS v FROM m WHERE {c} IS NOT NULL)"""
    for c in TEXT_INPUTS
)


def _design_matrix_sql() -> str:
    num = _NUMERIC_INPUTS
    medians = ", ".join(f"median(CAST({c} AS DOUBLE)) AS {c}" for c in num)
    filled = ", ".join(f"coalesce(CAST(m.{c} AS DOUBLE), med.{c}) AS {c}" for c in num)
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in num)
    modes = ", ".join(
        f"(SELECT {t} FROM m WHERE {t} IS NOT NULL GROUP BY {t} ORDER BY count(*) DESC, {t} LIMIT 1) AS {t}"
        for t in TEXT_INPUTS
    )
    cats = ", ".join(f"(SELECT list_sort(list(DISTINCT {t})) FROM m WHERE {t} IS NOT NULL) AS {t}" for t in TEXT_INPUTS)
    scaled = ", ".join(
        f"(({c} - m_{c}) / CASE WHEN s_{c} = 0 THEN 1.0 ELSE s_{c} END)::DOUBLE" for c in num
    )
    blocks = ", ".join(
        f"list_transform(cats.{t}, lambda v: (CASE WHEN coalesce(f.{t}, modes.{t}) = v THEN 1.0 ELSE 0.0 END)::DOUBLE)"
        for t in TEXT_INPUTS
    )
    return f"""
WITH m AS ({MODEL_INPUT_SELECTION_SQL}),
med AS (SELECT {medians} FROM m),
f AS (SELECT m.listing_id, m.high_demand_proxy, {filled}, {", ".join(f"m.{t}" for t in TEXT_INPUTS)} FROM m, med),
st AS (SELECT {stats} FROM f),
modes AS (SELECT {modes}),
cats AS (SELECT {cats})
SELECT f.listing_id, f.high_demand_proxy, list_concat([{scaled}], {blocks}) AS features
FROM f, st, modes, cats
"""


# Equivalent SQL (DuckDB dialect): the design row of every published feature row.
DESIGN_MATRIX_SQL = _design_matrix_sql()
