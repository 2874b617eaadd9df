"""Daily facts dealt to tasks by listing, with a bounded number of rows for each task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

FEW_ROWS, MANY_ROWS = 500_000, 4_000_000  # rows of one task, in small and in large tables
PLAIN_TASKS = 200  # up to so many, Spark deals rows out without sorting them


def by_listing(facts: DataFrame) -> DataFrame:
    """``facts`` with all rows of a listing in one task, in a number of tasks that follows from their count.

    Listings and dates shrink to little in a shuffle. Left to itself, Spark goes by those
    bytes and gives one task more rows the larger the table is.
    """
    rows = facts.count()
    tasks = max(min(math.ceil(rows / FEW_ROWS), PLAIN_TASKS), math.ceil(rows / MANY_ROWS), 1)
    return facts.repartition(tasks, "listing_id")
