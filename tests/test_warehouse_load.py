"""Copies of a database's warehouse tables. Rows are made up, and the database lives in this process alone."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from staylens.sources.jdbc import key_ranges
from staylens.sources.warehouse import SCHEMAS

DAY = dt.date(2026, 9, 1)
TEXTS = [None, "", " ", "x ", "X", "x", "ñ\U0001f600", "long " * 3000]
ROWS = {
    "listing": [(10**17 + k if k % 2 else k, k % 3 or None, k % 2, t or "", t or "", 2, None, 0.5, t, Decimal("0.10"), 1, 9999, None, t) for k, t in enumerate(TEXTS)],
    "host": [(1, "a", None), (2, "b", True)],
    "neighbourhood": [(0, "Çà"), (1, "çà")],
    "calendar_day": [(3, DAY, None, Decimal("1234567890.12"), None, 1, None)] * 3 + [(10**17 + k, DAY, True, None, None, 1, 2) for k in range(40)],
    "review": [(1, 10**17 + 1, DAY, 5, "p", None)],
}


@pytest.fixture(scope="module")
def database(spark):
    url = f"jdbc:derby:memory:c{uuid.uuid4().hex}"
    spark.range(1).toDF("N").write.jdbc(f"{url};create=true", "READY")
    for name, rows in ROWS.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.toDF(*[c.upper() for c in df.columns]).write.jdbc(url, name.upper())
    return url


def test_key_ranges_are_even_for_keys_of_mixed_magnitude(spark, database):
    ranges = key_ranges(spark, database, "CALENDAR_DAY", "LISTING_ID", rows=10)
    sizes = [spark.read.jdbc(database, f"(SELECT * FROM CALENDAR_DAY WHERE {r}) x").count() for r in ranges]
    assert sum(sizes) == 43 and 5 <= len(sizes) <= 9 and max(sizes) <= 10
    assert key_ranges(spark, database, "CALENDAR_DAY", "LISTING_ID") == ["1 = 1"]
