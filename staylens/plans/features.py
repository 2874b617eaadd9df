"""Point-in-time feature jobs over the warehouse tables below a root folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.cleaning import parse_bathrooms
from staylens.operators import features as ops
from staylens.operators import portfolio, privacy
from staylens.operators.backfill import feature_table_at
from staylens.session import run_dir
from staylens.sources.warehouse import Warehouse


def cutoff_dates(spark: SparkSession, root: str, past: int = ops.PAST_DAYS, future: int = ops.FUTURE_DAYS) -> dict:
    """The feature dates as Python literals (one aggregation per table)."""
    w = Warehouse(spark, root)
    return ops.resolve_cutoff(ops.date_ranges(w.calendar_day, w.review), past, future)


_DATE_COLUMNS = [
    "calendar_min_date",
    "calendar_max_date",
    "review_min_date",
    "review_max_date",
    "cutoff_date",
    "history_start_date",
    "label_end_date",
]


def feature_cutoff_dates(spark: SparkSession, root: str, past: int = ops.PAST_DAYS, future: int = ops.FUTURE_DAYS) -> DataFrame:
    """One row of date ranges and the derived cutoff, history start and label end."""
    dates = cutoff_dates(spark, root, past, future)
    return spark.createDataFrame([tuple(dates[c] for c in _DATE_COLUMNS)], ", ".join(f"{c} date" for c in _DATE_COLUMNS))


def _cutoff(spark: SparkSession, root: str, cutoff=None, past: int = ops.PAST_DAYS) -> dt.date:
    """``cutoff``, or the last one the calendar allows; its windows must lie inside the calendar."""
    days = ops.calendar_range(Warehouse(spark, root).calendar_day)
    if cutoff is None:
        return ops.resolve_cutoff(days, past)["cutoff_date"]
    return ops.check_cutoffs(days, [cutoff], past)[0]


def review_features(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Per listing: review features over reviews on or before the cutoff."""
    c = _cutoff(spark, root, cutoff)
    return ops.review_features(Warehouse(spark, root).review, [c]).drop("cutoff_date")


def calendar_window_features(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Per listing: availability and night limits over the 91 and 30 days up to the cutoff."""
    c = _cutoff(spark, root, cutoff)
    return ops.calendar_window_features(Warehouse(spark, root).calendar_day, [c]).drop("cutoff_date")


def demand_labels(spark: SparkSession, root: str, cutoff=None, threshold: float = ops.THRESHOLD) -> DataFrame:
    """Per listing: availability in the 30 days after the cutoff and the demand label."""
    c = _cutoff(spark, root, cutoff)
    return ops.demand_labels(Warehouse(spark, root).calendar_day, [c], threshold=threshold).drop("cutoff_date")


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each demand label, taken before any join."""
    return ops.label_distribution(demand_labels(spark, root))


def static_listing_features(spark: SparkSession, root: str) -> DataFrame:
    """One privacy-safe static row per listing; fails if listing ids repeat."""
    w = Warehouse(spark, root)
    assert_unique(w.listing.select("listing_id"), ["listing_id"], "listing")
    return ops.static_listing_features(w.listing, w.host, w.neighbourhood)


def assert_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise when ``keys`` repeat in ``df`` (a distributed count of the repeats)."""
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise ValueError(f"{what}: {', '.join(keys)} is not unique")


def feature_table(
    spark: SparkSession,
    root: str,
    dataset_version: str = ops.DATASET_VERSION,
    cutoff=None,
    past: int = ops.PAST_DAYS,
) -> DataFrame:
    """The labelled feature rows at the derived cutoff, before pruning."""
    w = Warehouse(spark, root)
    c = _cutoff(spark, root, cutoff, past)
    return ops.feature_table(w.listing, w.host, w.neighbourhood, w.calendar_day, w.review, [c], dataset_version, past=past)


DEFAULT_BACKFILL_CUTOFFS = (
    dt.date(2026, 8, 3),
    dt.date(2026, 8, 10),
    dt.date(2026, 8, 17),
    dt.date(2026, 8, 24),
    dt.date(2026, 8, 31),
)


def backfill_features(
    spark: SparkSession,
    root: str,
    out_path: str,
    cutoffs: Sequence = DEFAULT_BACKFILL_CUTOFFS,
    dataset_version: str = ops.DATASET_VERSION,
    past: int = ops.PAST_DAYS,
    future: int = ops.FUTURE_DAYS,
    threshold: float = ops.THRESHOLD,
) -> DataFrame:
    """Feature rows at several cutoffs in one job, written partitioned by cutoff.

    Every cutoff's windows are checked against the calendar first. The
    calendar and reviews are scanned once for all cutoffs and rolled up per
    listing and day; features at each cutoff are differences of running
    totals, so the cost grows with the data plus listings x cutoffs, not
    with rows x cutoffs. The output is
    partitioned by ``cutoff_date`` and written with dynamic partition
    overwrite, so rerunning one cutoff replaces only that cutoff's rows.
    Returns the written rows for the requested cutoffs.
    """
    w = Warehouse(spark, root)
    checked = ops.check_cutoffs(ops.date_ranges(w.calendar_day, w.review), cutoffs, past, future)
    rows = feature_table_at(
        w.listing, w.host, w.neighbourhood, w.calendar_day, w.review, checked, dataset_version, past=past,
        future=future, threshold=threshold,
    )
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("cutoff_date")
        .parquet(out_path)
    )
    stored = spark.read.parquet(out_path).where(F.col("cutoff_date").isin(checked))
    return stored.select(*ops.FEATURE_COLUMNS)


def multi_cutoff_feature_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The default five weekly cutoffs, written below the shared job folder."""
    return backfill_features(spark, root, run_dir(spark, "feature_backfill"))


def bathrooms_parse(spark: SparkSession, root: str) -> DataFrame:
    """Parsed bathroom counts next to their free text."""
    listing = Warehouse(spark, root).listing
    return listing.select("listing_id", "bathrooms_text", parse_bathrooms("bathrooms_text").alias("bathrooms"))


def listing_type_coercion(spark: SparkSession, root: str) -> DataFrame:
    """Listing numbers and flags with lenient, NULL-on-failure coercion."""
    return ops.coerce_listing_types(Warehouse(spark, root).listing)


def pii_policy_projection(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows with only the columns the PII policy releases."""
    return privacy.apply_pii_policy(Warehouse(spark, root).listing)


def host_pseudonyms(spark: SparkSession, root: str, salt: str) -> DataFrame:
    """A salted pseudonym per host."""
    return privacy.host_pseudonyms(Warehouse(spark, root).host, salt)


def listing_pii_strip(spark: SparkSession, root: str, salt: str) -> DataFrame:
    """The raw listings export without host names and with pseudonymous host keys."""
    return privacy.strip_host_pii(Warehouse(spark, root).raw_listings, salt)


# Listing columns the feature job reads from the warehouse (license is never read).
EXTRACT_COLUMNS = [
    "listing_id",
    "host_id",
    "neighbourhood_id",
    "room_type",
    "property_type",
    "accommodates",
    "bedrooms",
    "beds",
    "bathrooms_text",
    "listing_price",
    "minimum_nights",
    "maximum_nights",
    "instant_bookable",
]


def warehouse_column_extract(spark: SparkSession, root: str) -> DataFrame:
    """The listing columns the feature job needs.

    Column pruning reaches the scan. From a database (a JDBC address as ``root``) they
    are read in parallel ranges of listing_id.
    """
    return Warehouse(spark, root).listing.select(*EXTRACT_COLUMNS)


def table_preview(spark: SparkSession, root: str, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """A few listing rows; with ``order_by``, the first n in that order (a top-n, not a full sort)."""
    listing = Warehouse(spark, root).listing
    if order_by:
        return listing.orderBy(*order_by).limit(n)
    return listing.limit(n)


def host_portfolio_summary(spark: SparkSession, root: str, salt: str, as_of=dt.date(2026, 8, 31)) -> DataFrame:
    """Per pseudonymous host: listings, neighbourhoods, superhost flag and mean availability."""
    w = Warehouse(spark, root)
    return portfolio.host_portfolio_summary(w.listing, w.host, w.calendar_day, salt, as_of)


# Equivalent SQL (DuckDB dialect): the columns the feature job pulls from listing.
WAREHOUSE_COLUMN_EXTRACT_SQL = "SELECT " + ", ".join(EXTRACT_COLUMNS) + " FROM listing"


def neighbourhood_demand_trend(spark: SparkSession, root: str) -> DataFrame:
    """High-demand share per neighbourhood at each of the default backfill cutoffs."""
    return portfolio.neighbourhood_demand_share(multi_cutoff_feature_backfill(spark, root))
