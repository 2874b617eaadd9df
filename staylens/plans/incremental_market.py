"""A neighbourhood market summary that new calendar and review rows are added to.

Between deliveries a state is kept: totals per listing, and counts per listing and day for
the recent window. Taking in a delivery reads that state and the new rows, never older
rows, and writes a new state and summary. A row in an append-only log then makes them
current, so a job that stops half-way changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from staylens.operators import market as ops

LOG = "number int, delivery string, as_of date, folder string, taken_at timestamp"
TOTALS = "listing_id bigint, days bigint, available_days bigint, total_reviews bigint"
RECENT = "listing_id bigint, date date, days bigint, available_days bigint"


class OutdatedDelivery(ValueError):
    """A delivery for an earlier day than the summary already stands at."""


class MarketState:
    """The summary and its state below ``root``. One job at a time may take in deliveries."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG).parquet(f"{self.root}/log")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return self.spark.createDataFrame([], LOG)

    def take_in(self, delivery: str, as_of: dt.date, listing: DataFrame, calendar: DataFrame, review: DataFrame) -> bool:
        """Add the rows of a delivery and store the summary at ``as_of``; False if it was taken in before.

        ``calendar`` and ``review`` hold the delivery's rows alone, which may be of any
        earlier date. ``delivery`` names it. A delivery may come in parts with names of
        their own and the same ``as_of``.
        """
        log = self._log()
        if log.where(F.col("delivery") == delivery).limit(1).count():
            return False
        last = log.orderBy(F.desc("number")).first()
        if last and as_of < last["as_of"]:
            raise OutdatedDelivery(f"delivery {delivery!r} is of {as_of}, the summary of {last['as_of']}")
        stored = lambda name, schema: self.spark.read.schema(schema).parquet(f"{last['folder']}/{name}") if last else self.spark.createDataFrame([], schema)

        folder = f"{self.root}/states/{uuid.uuid4().hex}"
        new = self._written(ops.calendar_days(calendar), f"{folder}/delivered", RECENT)
        none = F.lit(0).cast("bigint")
        added = (
            stored("totals", TOTALS)
            .unionByName(new.select("listing_id", "days", "available_days", none.alias("total_reviews")))
            .unionByName(ops.listing_review_counts(review).select("listing_id", none.alias("days"), none.alias("available_days"), "total_reviews"))
        )
        sums = lambda names: [F.sum(c).alias(c) for c in names]
        totals = self._written(added.groupBy("listing_id").agg(*sums(["days", "available_days", "total_reviews"])), f"{folder}/totals", TOTALS)
        # Later summaries look back no further than this one.
        days = stored("recent", RECENT).unionByName(new).where(F.col("date") >= F.lit(ops.recent_start(as_of)))
        recent = self._written(days.groupBy("listing_id", "date").agg(*sums(["days", "available_days"])), f"{folder}/recent", RECENT)
        ops.summary_of_totals(listing, totals, recent, as_of).write.parquet(f"{folder}/summary")

        row = (last["number"] + 1 if last else 1, delivery, as_of, folder, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
        self.spark.createDataFrame([row], LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        return True

    def _written(self, rows: DataFrame, path: str, schema: str) -> DataFrame:
        rows.write.parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def summaries(self) -> DataFrame:
        """The summary as it stood at each ``as_of``, after the last delivery for that day."""
        newest = self._log().groupBy("as_of").agg(F.max_by("folder", "number").alias("folder")).orderBy("as_of").collect()
        if not newest:
            raise FileNotFoundError(f"no delivery has been taken in below {self.root}")
        parts = [self.spark.read.parquet(f"{r['folder']}/summary").select(F.lit(r["as_of"]).alias("as_of"), *ops.SUMMARY_COLUMNS) for r in newest]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out
