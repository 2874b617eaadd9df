"""Sources: ranged JDBC reads (in-process Derby), declared-schema reads, missing paths."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from staylens.plans import features
from staylens.sources.files import read_raw_listings
from staylens.sources.jdbc import read_jdbc
from staylens.sources.warehouse import WAREHOUSE_TABLES, Warehouse, read_table


def test_ranged_jdbc_read_returns_every_row(spark, sf001):
    listing = Warehouse(spark, sf001).listing.select(
        F.col("listing_id").alias("LISTING_ID"), F.col("room_type").alias("ROOM_TYPE"), F.col("accommodates").alias("ACCOMMODATES")
    )
    # An in-memory Derby database inside this JVM: no server and no port.
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    listing.write.jdbc(url, "LISTING", mode="overwrite")
    got = read_jdbc(spark, url, "LISTING", ["LISTING_ID", "ACCOMMODATES"], partition_column="LISTING_ID", num_partitions=4)
    assert got.columns == ["LISTING_ID", "ACCOMMODATES"]
    assert got.rdd.getNumPartitions() == 4
    want = listing.select("LISTING_ID", "ACCOMMODATES")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_feature_table_from_a_database_equals_the_one_from_files(spark, sf001):
    # An in-memory Derby database inside this JVM: no server and no port.
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    w = Warehouse(spark, sf001)
    some = w.listing.orderBy("listing_id").limit(40).select("listing_id")
    root = tempfile.mkdtemp(prefix="staylens-test-")
    for name in WAREHOUSE_TABLES:
        rows = w.table(name)
        if name in ("calendar_day", "review"):
            rows = rows.join(some, "listing_id", "left_semi")
        rows.write.parquet(f"{root}/{name}.parquet")
        upper = spark.read.parquet(f"{root}/{name}.parquet")
        upper.toDF(*[c.upper() for c in upper.columns]).write.jdbc(url, name.upper(), mode="overwrite")
    files, database = features.feature_table(spark, root), features.feature_table(spark, url)
    assert files.count() > 0 and database.schema == files.schema
    assert files.exceptAll(database).count() == 0 and database.exceptAll(files).count() == 0


def test_missing_inputs_fail_by_name(spark, scratch):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_raw_listings(spark, f"{scratch}/nowhere.csv")
    with pytest.raises(FileNotFoundError, match="listing"):
        read_table(spark, f"{scratch}/empty", "listing")


def test_declared_schema_keeps_values(spark, sf001):
    raw = read_raw_listings(spark, f"{sf001}/raw_listings.parquet")
    assert [f.dataType.simpleString() for f in raw.schema.fields] == [
        "bigint", "string", "double", "int", "int", "int", "bigint", "string"
    ]
    assert raw.count() == spark.read.parquet(f"{sf001}/raw_listings.parquet").count()


def test_date_partitioned_calendar_prunes_and_round_trips(spark, sf001, scratch):
    import contextlib
    import io

    from staylens.operators.market import calendar_listing_stats, calendar_recent
    from staylens.sources.layout import write_calendar_by_date

    original = read_table(spark, sf001, "calendar_day")
    write_calendar_by_date(original, f"{scratch}/calendar_day.parquet", partitions=4)
    stored = read_table(spark, scratch, "calendar_day")
    assert stored.schema == original.schema
    assert stored.exceptAll(original).count() == 0 and original.exceptAll(stored).count() == 0
    recent = calendar_recent(stored)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        recent.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(date" in buf.getvalue() and "2026-08-01" in buf.getvalue()
    a = calendar_listing_stats(stored)
    b = calendar_listing_stats(original)
    assert a.exceptAll(b).count() == 0
