"""Market-summary jobs over the warehouse tables below a root folder.

Each job takes ``(spark, root)`` plus parameters with the production defaults
and returns a DataFrame; jobs that publish data write below the shared folder
named by ``spark.checkpoint.dir`` unless an output folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import market as ops
from staylens.operators import co_reviews, duplicates, occupancy, portfolio
from staylens.operators import price_benchmark as benchmark
from staylens.operators.features import calendar_range, resolve_cutoff
from staylens.operators.quality import market_summary_checks
from staylens.session import job_dir, path_key, source_key
from staylens.sources.summary_store import SnapshotStore
from staylens.sources.warehouse import Warehouse


def calendar_recent_30(spark: SparkSession, root: str, as_of=ops.DEFAULT_AS_OF) -> DataFrame:
    """Per listing: calendar price and availability from as_of - 30 days onward."""
    return ops.calendar_recent(Warehouse(spark, root).calendar_day, as_of)


def calendar_listing_stats(spark: SparkSession, root: str, as_of=ops.DEFAULT_AS_OF) -> DataFrame:
    """Per listing: available share overall and from as_of - 30 days onward."""
    return ops.calendar_listing_stats(Warehouse(spark, root).calendar_day, as_of)


def listing_review_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per listing, all dates."""
    return ops.listing_review_counts(Warehouse(spark, root).review)


def host_listing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Listings per non-null host id."""
    return ops.host_listing_counts(Warehouse(spark, root).listing)


def market_summary(spark: SparkSession, root: str, as_of=ops.DEFAULT_AS_OF) -> DataFrame:
    """The per-neighbourhood market summary."""
    w = Warehouse(spark, root)
    return ops.market_summary(w.listing, w.calendar_day, w.review, as_of)


def approximate_market_summary(spark: SparkSession, root: str, as_of=ops.DEFAULT_AS_OF) -> DataFrame:
    """The market summary with sketch-based median prices."""
    w = Warehouse(spark, root)
    return ops.approximate_market_summary(w.listing, w.calendar_day, w.review, as_of)


def baseline_neighbourhood_summary(spark: SparkSession, root: str, as_of=ops.DEFAULT_AS_OF) -> DataFrame:
    """The direct summary over the recent calendar window, largest first."""
    w = Warehouse(spark, root)
    return ops.baseline_summary(w.listing, w.calendar_day, w.review, as_of)


def top_neighbourhoods(spark: SparkSession, root: str, k: int = 10, as_of=ops.DEFAULT_AS_OF) -> DataFrame:
    """The k neighbourhoods with the most listings."""
    return ops.top_neighbourhoods(market_summary(spark, root, as_of), k)


def listing_occupancy_spells(spark: SparkSession, root: str) -> DataFrame:
    """Every unbroken run of unavailable days per listing."""
    return occupancy.occupancy_spells(Warehouse(spark, root).calendar_day)


def time_to_booking_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per neighbourhood, the share of open listings still without an unavailable day after each day from the cutoff."""
    w = Warehouse(spark, root)
    cutoff = resolve_cutoff(calendar_range(w.calendar_day))["cutoff_date"]
    return occupancy.booking_curve(w.listing, w.calendar_day, cutoff)


def co_reviewed_listings(spark: SparkSession, root: str, least_shared: int = 2, least_similarity: float = 0.1) -> DataFrame:
    """Pairs of listings that largely the same guests reviewed."""
    return co_reviews.co_reviewed(Warehouse(spark, root).review, least_shared, least_similarity)


def probable_duplicate_listings(spark: SparkSession, root: str, least_agreeing: int = 8) -> DataFrame:
    """Pairs of listings that probably offer the same home."""
    return duplicates.probable_duplicates(Warehouse(spark, root).listing, least_agreeing)


def listing_price_benchmark(spark: SparkSession, root: str, guests_apart: int = 1) -> DataFrame:
    """Each listing's price against the median of similar homes nearby, which is also a price to suggest."""
    return benchmark.price_benchmark(Warehouse(spark, root).listing, guests_apart)


def neighbourhood_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-neighbourhood statistics of the raw listings export."""
    return ops.neighbourhood_stats(Warehouse(spark, root).raw_listings)


# ---------------------------------------------------------------- stored summary


class SummaryRefreshFailed(RuntimeError):
    """A rebuilt summary failed its checks; the previous snapshot stays published."""


def summary_store(spark: SparkSession, root: str, as_of=ops.DEFAULT_AS_OF, store_root: str | None = None) -> SnapshotStore:
    """The snapshot store of the summary of ``root`` at ``as_of``, the same one when its tables change."""
    if store_root is None:
        store_root = job_dir(spark, "market_summary", path_key(root), str(as_of))
    return SnapshotStore(spark, store_root)


def refresh_market_summary(
    spark: SparkSession,
    root: str,
    as_of=ops.DEFAULT_AS_OF,
    store_root: str | None = None,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Rebuild the stored summary as a new snapshot, check it, publish if it passes.

    The snapshot is written first and checked as written. Only a passing
    snapshot is published (a log row marked published); a failing one is
    logged unpublished, readers keep the previous snapshot, and the job raises
    ``SummaryRefreshFailed`` naming the failed checks. Every run appends its
    check row to the refresh log. Returns the one-row check table.
    """
    store = summary_store(spark, root, as_of, store_root)
    path = store.write_snapshot(market_summary(spark, root, as_of))
    checks = market_summary_checks(store.read_snapshot(path)).cache()
    row = checks.first()
    store.append_log(path, bool(row["passed"]), f"refresh of {_tables_key(spark, root)}", checks)
    if not row["passed"] and raise_on_failure:
        raise SummaryRefreshFailed("market summary refresh failed: " + ", ".join(row["failed_checks"]))
    return checks


def market_summary_refresh(spark: SparkSession, root: str, as_of=ops.DEFAULT_AS_OF) -> DataFrame:
    """Refresh the stored summary and return its check row, passed or not.

    The failure is recorded in the refresh log and nothing is published; the
    row shows which checks failed.
    """
    return refresh_market_summary(spark, root, as_of, raise_on_failure=False)


def stored_summary(spark: SparkSession, root: str, as_of=ops.DEFAULT_AS_OF, store_root: str | None = None) -> DataFrame:
    """Read the stored summary by name: the newest published snapshot.

    When nothing was ever published, the summary of the present tables is
    materialized as a snapshot (unchecked, recorded as such in the log) and that is
    served, as a materialized view would be on first read.
    """
    store = summary_store(spark, root, as_of, store_root)
    path = store.latest(published_only=True)
    if path is None:
        note = f"materialized from {_tables_key(spark, root)}"
        path = store.latest(published_only=False, note_prefix=note)
        if path is None:
            path = store.write_snapshot(market_summary(spark, root, as_of))
            store.append_log(path, False, note)
    return store.read_snapshot(path)


def _tables_key(spark: SparkSession, root: str) -> str:
    return source_key(spark, root, ["listing", "calendar_day", "review"])


def dashboard_feed(spark: SparkSession, root: str, as_of=ops.DEFAULT_AS_OF) -> DataFrame:
    """The dashboard's rows: the stored summary without minimum nights, largest first."""
    return ops.dashboard_view(stored_summary(spark, root, as_of))


def neighbourhood_price_bands(spark: SparkSession, root: str) -> DataFrame:
    """Listing price quartiles and the priced share per neighbourhood."""
    return portfolio.neighbourhood_price_bands(Warehouse(spark, root).listing)


def listing_availability_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly available share per listing over the whole calendar."""
    return portfolio.listing_availability_trend(Warehouse(spark, root).calendar_day)
