"""Embedding vectors as whole numbers, in batches of NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 256  # whole-number steps to one
LARGEST = float(1 << 20)  # components of this size or more can't be scored exactly
ROWS = 8192  # vectors a task holds at once
BLOCK_BYTES = 32 << 20  # queries sent to the tasks at once


def whole_vectors(rows: DataFrame, *others: str) -> DataFrame:
    """vec_id, the columns ``others`` and ``vector``: each component x of ``embedding`` as floor(256 * x).

    Rows with a null id, a null vector, or a component that is null, not finite or
    2**20 or more in size take no part.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)) & ~F.isnan(x))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS).cast("int"))
    return rows.where(rows["vec_id"].isNotNull() & rows["embedding"].isNotNull() & usable).select("vec_id", *others, whole.alias("vector"))


def spread(vectors: DataFrame) -> DataFrame:
    """``vectors`` dealt evenly to tasks: enough to use the cluster, each with ``ROWS`` rows or more where it can."""
    most = 4 * vectors.sparkSession.sparkContext.defaultParallelism
    return vectors.repartition(min(most, vectors.count() // ROWS + 1), "vec_id")


def width(vectors: DataFrame) -> int:
    """Components of the longest vector; shorter ones count as filled up with zeros."""
    return vectors.agg(F.max(F.size("vector"))).first()[0] or 1


def matrix(vectors: pa.Array, components: int) -> np.ndarray:
    """Lists of whole numbers as rows of float64, in which their inner products are exact."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(lengths) and (lengths == components).all():
        return values.reshape(-1, components)
    out = np.zeros((len(lengths), components))
    out[np.arange(components) < lengths[:, None]] = values
    return out


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in tables of about ``ROWS`` rows."""
    held, rows = [], 0
    for batch in batches:
        for begin in range(0, batch.num_rows, ROWS):
            held.append(batch.slice(begin, ROWS))
            rows += held[-1].num_rows
            if rows >= ROWS:
                yield pa.Table.from_batches(held).combine_chunks()
                held, rows = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def query_blocks(queries: DataFrame, components: int) -> Iterator[pa.Table]:
    """``queries`` (with the column ``vec_id``) in blocks of bounded size, one at a time."""
    count = queries.count() * components * 8 // BLOCK_BYTES + 1
    for k in range(count):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(count)) == k).toArrow()
        if block.num_rows:
            yield block.combine_chunks()


def best(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` first rows of each group: highest scores first, ties by smaller id."""
    order = np.lexsort((ids, -scores, groups))
    groups = groups[order]
    first = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])[: len(groups)])
    rank = np.arange(len(groups)) - np.repeat(first, np.diff(np.append(first, len(groups))))
    return order[rank < k]
