"""Bursts of scoring traffic: requests that follow one another without a long gap.

Requests are counted in cells of time as long as the greatest gap, with the first and
last arrival of each, so all requests of a cell belong to one burst. The stream keeps
one small row for each cell, however many requests arrive or how late; neighbouring
cells are joined into bursts when the counts are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.operators import requests as rq
from staylens.streaming.request_monitor import current_counts, start_request_counts
from staylens.streaming.request_scoring import log_files, stream_dir

GAP_SECONDS = 300


def cell_counts(requests: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """cell, burst_start, burst_end, requests, records for each cell of ``gap_seconds`` with requests.

    Works on a stored table and on a stream. Re-sent requests count each time; those
    without a time are left out.
    """
    records = rq.request_records(requests.where(F.col("received_at").isNotNull()))
    cell = F.floor(F.unix_micros("received_at") / F.lit(gap_seconds * 1_000_000)).alias("cell")
    return records.groupBy(cell).agg(
        F.min("received_at").alias("burst_start"),
        F.max("received_at").alias("burst_end"),
        F.count_if(F.col("record_index") <= 0).alias("requests"),  # each has one first record or one body error
        F.count_if(F.col("body_error").isNull()).alias("records"),
    )


def joined_bursts(cells: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per burst: burst_start, burst_end, requests, records.

    A gap of exactly ``gap_seconds`` still joins. One task orders the cells; there are
    at most 105,000 of five minutes a year, however many the requests.
    """
    in_order = Window.orderBy("cell")
    gap = F.unix_micros("burst_start") - F.unix_micros(F.lag("burst_end").over(in_order))
    opens = F.coalesce((gap > gap_seconds * 1_000_000).cast("long"), F.lit(1))
    numbered = cells.withColumn("opens", opens).withColumn("burst", F.sum("opens").over(in_order))
    return numbered.groupBy("burst").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"),
        F.sum("requests").alias("requests"), F.sum("records").alias("records"),
    ).drop("burst")


def request_bursts(spark: SparkSession, root: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Count everything logged since the last run, then return all bursts."""
    out_root = stream_dir(spark, root, f"request_bursts_{gap_seconds}")
    start_request_counts(spark, log_files(root), out_root, lambda log: cell_counts(log, gap_seconds)).awaitTermination()
    return joined_bursts(current_counts(spark, out_root, "cell"), gap_seconds)
