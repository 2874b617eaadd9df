"""Uniform random shards of equal row counts, by an external two-pass shuffle.

Pass one scatters records over buckets by a seeded hash of their place in the stored
table, so equal records are spread like any others; a bucket holds what one
task can keep in memory. Pass two puts each bucket in random order (Fisher-Yates,
which Spark's ``shuffle`` does). The buckets in turn then form one random sequence
of all records, which is dealt to the shards like cards. The buckets' row counts are
taken beforehand, so the records themselves move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from staylens.llm.storage import staged

BUCKET_BYTES = 32 << 20


def _stored(records: DataFrame) -> DataFrame:
    """``records`` as rows of Parquet files, which keep their places when they are read again."""
    try:
        records.select(records.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        return staged(records, "records")
    return records


def shuffled_shards(records: DataFrame, shards: int, size: Column | str, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``records`` with the columns ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps).

    Row counts of the shards differ by one at most. ``size`` is the column or
    expression of a record's bytes, from which the number of buckets follows (null counts
    as none). An empty table gives an empty result. Columns named ``shard`` or ``slot``
    are replaced. ``records`` is read several times; unless it reads Parquet files it is
    stored first. Partitions hold ascending buckets.
    """
    records = _stored(records.drop("shard", "slot"))
    total = records.agg(F.sum(size)).first()[0] or 0
    buckets = int(total // bucket_bytes) + 1
    row = F.struct(*[F.col(c) for c in records.columns])
    file = records.metadataColumn("_metadata")
    place = F.xxhash64(F.lit(seed), file["file_path"], file["row_index"])
    scattered = records.select(row.alias("row"), F.pmod(place, F.lit(buckets)).alias("bucket"))
    counts = scattered.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("bucket")) - F.col("n")
    in_order = F.array_sort(F.collect_list("row"))  # so that the order of arrival doesn't count
    shuffled = scattered.repartitionByRange(buckets, "bucket").groupBy("bucket").agg(F.shuffle(in_order, seed).alias("rows"))
    placed = shuffled.join(F.broadcast(counts.select("bucket", before.alias("before"))), "bucket")
    position = F.col("before") + F.col("place")
    return placed.select("before", F.posexplode("rows").alias("place", "row")).select(
        "row.*",
        F.pmod(position, F.lit(shards)).cast("int").alias("shard"),
        F.floor(position / shards).alias("slot"),
    )


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` as Parquet, in a folder ``shard=N`` for each shard, and return a reader of it.

    A shard's files, by name, hold its rows in slot order.
    """
    placed = shuffled_shards(docs, shards, F.coalesce(F.octet_length("text"), F.lit(0)) + 1, seed, bucket_bytes)
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)
