"""Exact search for the vectors with the highest inner products, pruned by segment statistics.

A vector is cut into segments, and each segment is summed up by its mean and standard
deviation. For segments of length n the squared distance of two vectors is at least

    sum of n * ((mean - mean')**2 + (deviation - deviation')**2)

and, since their lengths are known, their inner product is at most
sum of n * (mean * mean' + deviation * deviation'). Few long segments are tried first, then
more short ones; the exact product is taken of the pairs that no bound rules out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.storage import staged
from staylens.llm.vectors import best, chunks, matrix, query_blocks, spread, width

SEGMENTS = (4, 16, 32)  # coarse to fine
QUERIES = 1024  # compared at once
FIRST_TILE, LARGEST_TILE = 64, 2048  # candidates compared at once; the first ones set the thresholds
DENSE = 1 / 16  # share of pairs from which a whole matrix product is faster than single ones


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, times the root of its length; rows' inner products bound those of ``vectors``."""
    length = -(-vectors.shape[1] // segments)
    padded = np.pad(vectors, ((0, 0), (0, length * segments - vectors.shape[1]))).reshape(len(vectors), segments, length)
    return np.concatenate([padded.mean(axis=2), padded.std(axis=2)], axis=1) * np.sqrt(length)


def _levels(vectors: np.ndarray) -> list[np.ndarray]:
    return [segment_statistics(vectors, s) for s in SEGMENTS if 2 * s <= vectors.shape[1]] + [vectors]


def _products(left: np.ndarray, right: np.ndarray, alive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` in the pairs that are still ``alive``, and the pairs' inner products."""
    i, j = np.nonzero(alive)
    if len(i) > DENSE * alive.size:
        return i, (left @ right.T)[i, j]
    return i, np.einsum("ij,ij->i", left[i], right[j])


class Search:
    """The best candidates so far of a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.levels, self.k = ids, _levels(vectors), k
        self.found = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]  # query's place, score, candidate's id
        self.least = np.full(len(ids), -np.inf)  # a new candidate must reach this score

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        levels = _levels(vectors)
        begin, size = 0, FIRST_TILE
        while begin < len(ids):
            tile = slice(begin, begin + size)
            self._compare(ids[tile], [level[tile] for level in levels])
            begin, size = begin + size, min(2 * size, LARGEST_TILE)

    def _compare(self, ids: np.ndarray, levels: list[np.ndarray]) -> None:
        alive = self.ids[:, None] != ids
        for own, other in zip(self.levels, levels):
            query, score = _products(own, other, alive)
            alive[alive] = near = score > self.least[query] - 0.5  # scores are whole numbers, bounds may be off by rounding
        rows = (query[near], np.rint(score[near]), ids[np.nonzero(alive)[1]])
        joined = [np.concatenate(x) for x in zip(self.found, rows)]
        kept = best(*joined, self.k)
        self.found = [x[kept] for x in joined]
        counts = np.bincount(self.found[0], minlength=len(self.ids))
        last = np.cumsum(counts) - 1
        full = counts == self.k
        self.least[full] = self.found[1][last[full]]


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product with each query: query_id, rank (from 1), vec_id, score.

    Both tables have the columns ``vec_id`` (long) and ``vector`` (whole numbers); others
    are ignored. Ties go to the smaller vec_id, and there are fewer rows where there are
    fewer candidates. Rows with the query's own id are not its candidates. Of queries
    with the same id the one with the greatest vector is answered. Rows of ``vectors``
    repeated under one id are found as often as they occur. Queries are compared in
    blocks of bounded size, each with all rows.
    """
    candidates = staged(vectors.select("vec_id", "vector"), "vectors")
    asked = staged(queries.groupBy("vec_id").agg(F.max("vector").alias("vector")), "queries")
    components = max(width(candidates), width(asked))
    schema = "query_id long, vec_id long, score long"
    found = vectors.sparkSession.createDataFrame([], schema)
    for block in query_blocks(asked, components):
        sent = vectors.sparkSession.sparkContext.broadcast((block["vec_id"].to_numpy(), matrix(block["vector"].chunk(0), components)))
        found = found.unionByName(staged(spread(candidates).mapInArrow(_searcher(sent, components, k), schema), "found"))
        sent.destroy()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searcher(sent, components: int, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, asked = sent.value
        searches = [Search(ids[at : at + QUERIES], asked[at : at + QUERIES], k) for at in range(0, len(ids), QUERIES)]
        for rows in chunks(batches):
            others, vectors = rows["vec_id"].to_numpy(), matrix(rows["vector"].chunk(0), components)
            for s in searches:
                s.add(others, vectors)
        for s in searches:
            query, score, found = s.found
            yield pa.RecordBatch.from_arrays([pa.array(s.ids[query]), pa.array(found), pa.array(score.astype(np.int64))], ["query_id", "vec_id", "score"])

    return search
