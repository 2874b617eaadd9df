"""Reading warehouse tables over JDBC in parallel key ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

RANGE_ROWS = 100_000  # rows that one task reads, about
BINS = 256  # stretches of keys counted in one query


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None) -> tuple:
    """Least and greatest value of ``column``, computed by the database (one row)."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return row[0], row[1]


def key_ranges(
    spark: SparkSession, url: str, table: str, column: str, rows: int = RANGE_ROWS, properties: dict | None = None
) -> list[str]:
    """WHERE clauses for ranges of a whole-number ``column`` that hold about ``rows`` rows each, NULL keys included.

    The database counts its rows in ``BINS`` equal stretches of the keys, and crowded
    stretches again in finer ones. So ranges are even for keys of mixed magnitude too,
    and their number follows the table's size. One key is never split.
    """
    low, high = key_bounds(spark, url, table, column, properties)
    if low is None:
        return ["1 = 1"]
    counts, todo = {}, [(int(low), int(high))]  # first key of each stretch: its rows
    while todo:
        low, high = todo.pop()
        width = (high - low) // BINS + 1
        bins = f"(SELECT FLOOR(({column} - {low}) / {width}) AS bin FROM {table} WHERE {column} BETWEEN {low} AND {high}) bins"
        for bin_number, n in spark.read.jdbc(url, f"(SELECT bin, COUNT(*) AS n FROM {bins} GROUP BY bin) counts", properties=properties or {}).collect():
            first = low + int(bin_number) * width
            if n > rows and width > 1:
                todo.append((first, min(first + width - 1, high)))
            else:
                counts[first] = n
    starts, held = [], rows
    for first in sorted(counts):
        if held + counts[first] > rows:
            starts.append(first)
            held = 0
        held += counts[first]
    inner = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(starts[1:], starts[2:])]
    if len(starts) == 1:
        return ["1 = 1"]
    return [f"{column} < {starts[1]} OR {column} IS NULL", *inner, f"{column} >= {starts[-1]}"]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    lower: int | None = None,
    upper: int | None = None,
    properties: dict | None = None,
    predicates: Sequence[str] | None = None,
) -> DataFrame:
    """Load chosen columns of a table (or a parenthesised subquery) in parallel.

    With ``partition_column`` the read is split into ``num_partitions``
    ranges of that numeric column between ``lower`` and ``upper`` (asked of
    the database when not given); each range is one task and one query.
    Equal-width ranges suit evenly spread keys; for keys of mixed magnitude
    pass ``predicates`` instead: disjoint WHERE clauses that together cover
    every row (NULL keys included), one task each.
    Only ``columns`` are selected, so the database ships nothing else.
    """
    props = dict(properties or {})
    if predicates:
        df = spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    elif partition_column:
        if lower is None or upper is None:
            lo, hi = key_bounds(spark, url, table, partition_column, props)
            lower = lo if lower is None else lower
            upper = hi if upper is None else upper
        if lower is None:
            df = spark.read.jdbc(url, table, properties=props)
        else:
            df = spark.read.jdbc(
                url,
                table,
                column=partition_column,
                lowerBound=int(lower),
                upperBound=int(upper) + 1,
                numPartitions=num_partitions,
                properties=props,
            )
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return df.select(*columns) if columns else df
