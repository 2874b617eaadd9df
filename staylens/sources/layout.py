"""Storage layout for the calendar, the largest table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_calendar_by_date(calendar: DataFrame, path: str, partitions: int | None = None, max_rows_per_file: int = 5_000_000) -> None:
    """Store the calendar partitioned by date, listings contiguous within each day.

    Every job reads the calendar through a date window, so a date-partitioned
    copy lets the window prune whole folders (PartitionFilters) instead of
    relying on row-group statistics. Rows are range-partitioned on
    (date, listing_id) first: each task writes a slice of a few dates, a busy
    date is spread over several tasks, and files stay under
    ``max_rows_per_file`` rows. The stored schema is unchanged, so the
    warehouse reader reads the copy as it reads any calendar.
    """
    n = partitions or int(calendar.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        calendar.repartitionByRange(n, "date", "listing_id")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_rows_per_file)
        .partitionBy("date")
        .parquet(path)
    )
