"""Rows a classifier may learn from, and the rows kept apart to measure it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column, folds: int = FOLDS) -> Column:
    """True for one in ``folds`` ids, chosen by the CRC-32 of the id as text (null as empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds == 0


def training_labels(labels: DataFrame, name: str) -> DataFrame:
    """One row for each labelled id outside the held-out fold: doc_id, label (0 or 1).

    Rows with a null id or label are left out. An id labelled more than once takes
    the larger label.
    """
    known = labels.where(labels["doc_id"].isNotNull() & labels[name].isNotNull() & ~held_out(labels["doc_id"]))
    return known.groupBy("doc_id").agg(F.max(known[name].cast("int")).alias("label"))
