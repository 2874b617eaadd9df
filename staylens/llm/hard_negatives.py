"""Hard negatives for contrastive training, found with an inverted multi-index.

Vectors are cut into two halves, each with its own codebook of centres; a pair of centres
is a cell. No row of a cell can score above the sum of two half-scores: the anchor's half
with the centre, plus its length times the radius of the centre's rows. A heap visits the
cells of all pairs by falling bound. The search for a score window ends, with nothing
missed, once the next bound lies below the window or below the last row wanted from it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.storage import staged
from staylens.llm.vectors import chunks, matrix, query_blocks, spread, width

POSITIVES, NEGATIVES = 5, 3
LEAST_PERCENT, MOST_PERCENT = 50, 95  # of the positive's score
CENTRES = 16  # of each half
SAMPLE_ROWS = 8192  # that the centres are fitted on; every row is indexed
ROUNDS = 10  # of fitting
SCORED = 512  # rows gathered before they are scored, at least


def fit_centres(sample: np.ndarray) -> np.ndarray:
    """``CENTRES`` centres of ``sample`` (fewer if it has fewer distinct rows, zero if it has none), by Lloyd's k-means."""
    centres = np.unique(sample, axis=0) if len(sample) else np.zeros((1, sample.shape[1]))
    centres = centres[:: -(-len(centres) // CENTRES)].copy()
    for _ in range(ROUNDS):
        own = _nearest(sample, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        rows = np.bincount(own, minlength=len(centres))
        centres[rows > 0] = sums[rows > 0] / rows[rows > 0, None]
    return centres


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * rows @ centres.T, axis=1)


def _halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = (vectors.shape[-1] + 1) // 2
    return vectors[..., :middle], vectors[..., middle:]


class MultiIndex:
    """Rows by cell, with the radius of each centre's rows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: list[np.ndarray]):
        self.codebooks, self.radii, own = codebooks, [], []
        for half, centres in zip(_halves(vectors), codebooks):
            own.append(_nearest(half, centres))
            radius = np.full(len(centres), -np.inf)  # of centres without rows
            np.maximum.at(radius, own[-1], np.linalg.norm(half - centres[own[-1]], axis=1))
            self.radii.append(radius)
        cell = own[0] * len(codebooks[1]) + own[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.begin = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1)).tolist()

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """All rows in groups, each with a bound that neither it nor any later group exceeds in score."""
        bounds, orders = [], []
        for half, centres, radius in zip(_halves(anchor), self.codebooks, self.radii):
            length = np.linalg.norm(half)
            bound = np.where(radius < 0, -np.inf, centres @ half + length * np.maximum(radius, 0))
            order = np.argsort(-bound)[: int((radius >= 0).sum())]
            bounds.append(bound[order].tolist())
            orders.append(order.tolist())
        (first, second), (rows, columns), wide = bounds, orders, len(self.codebooks[1])
        heap = [(-first[0] - second[0], 0, 0)] if first else []
        taken, size, top = [], 0, None
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            cell = rows[i] * wide + columns[j]
            begin, end = self.begin[cell], self.begin[cell + 1]
            if begin < end:
                top = -bound if top is None else top
                taken.append(np.arange(begin, end))
                size += end - begin
                if size >= SCORED:
                    yield top, np.concatenate(taken)
                    taken, size, top = [], 0, None
        if taken:
            yield top, np.concatenate(taken)


class Anchor:
    """One anchor's score windows, and the first rows found so far for each."""

    def __init__(self, vec_id: int, label: int, vector: np.ndarray, windows: list[dict], same_label: bool, k: int):
        self.id, self.label, self.vector, self.same_label, self.k = vec_id, label, vector, same_label, k
        self.windows = [(w["low"], w["high"], w["key"]) for w in windows]
        self.found: list[list[tuple[int, int]]] = [[] for _ in windows]  # (-score, id), in order

    def _least(self) -> list[float]:
        """For each window the lowest score that a new row needs."""
        return [max(low, -found[-1][0]) if len(found) == self.k else low for (low, _, _), found in zip(self.windows, self.found)]

    def search(self, index: MultiIndex) -> None:
        least = self._least()
        for bound, rows in index.visit(self.vector):
            if bound < min(least, default=np.inf) - 0.5:  # bounds may be off by rounding, scores are whole numbers
                return
            scores = np.rint(index.vectors[rows] @ self.vector)
            wanted = ((index.labels[rows] == self.label) == self.same_label) & (index.ids[rows] != self.id) & (scores >= min(least))
            scores, ids = scores[wanted], index.ids[rows[wanted]]
            for k, (_, high, _) in enumerate(self.windows):
                fits = (scores >= least[k]) & (scores <= high)
                if fits.any():
                    new = zip((-scores[fits]).astype(np.int64).tolist(), ids[fits].tolist())
                    self.found[k] = heapq.nsmallest(self.k, [*self.found[k], *new])
            least = self._least()


def first_in_windows(vectors: DataFrame, anchors: DataFrame, codebooks: list[np.ndarray], same_label: bool, k: int) -> DataFrame:
    """The first ``k`` rows in each score window of each anchor: anchor_id, key, place, vec_id, score.

    ``anchors`` has vec_id, label, vector and ``windows``, an array of (key, low, high),
    bounds included. Rows come in order of falling score, then of rising vec_id. They share
    the anchor's label or, if ``same_label`` is false, have another one.
    """
    components = sum(c.shape[1] for c in codebooks)
    schema = "anchor_id long, key long, vec_id long, score long"
    found = vectors.sparkSession.createDataFrame([], schema)
    for block in query_blocks(anchors, components):
        sent = vectors.sparkSession.sparkContext.broadcast(block)
        found = found.unionByName(staged(spread(vectors).mapInArrow(_searcher(sent, codebooks, same_label, k), schema), "windows"))
        sent.destroy()
    place = F.row_number().over(Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", place).where(F.col("place") <= k)


def _searcher(sent, codebooks: list[np.ndarray], same_label: bool, k: int):
    components = sum(c.shape[1] for c in codebooks)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = sent.value
        rows = zip(*(block[c].to_pylist() for c in ("vec_id", "label")), matrix(block["vector"].chunk(0), components), block["windows"].to_pylist())
        anchors = [Anchor(*row, same_label, k) for row in rows]
        for part in chunks(batches):
            index = MultiIndex(part["vec_id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"].chunk(0), components), codebooks)
            for anchor in anchors:
                anchor.search(index)
        out = [(a.id, key, vec_id, -score) for a in anchors for (_, _, key), found in zip(a.windows, a.found) for score, vec_id in found]
        columns = np.array(out, np.int64).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "key", "vec_id", "score"])

    return search


def hard_negatives(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """Rows of other labels that score almost like an anchor's positives.

    Both tables have vec_id, label (whole numbers) and vector; rows with a null label take no part,
    and ``anchors`` are rows of ``vectors``. An anchor's positives are the ``POSITIVES``
    other rows of its label with the highest inner product. For each positive the first
    ``NEGATIVES`` rows of other labels come back whose score is ``LEAST_PERCENT`` to
    ``MOST_PERCENT`` per cent of the positive's: anchor_id, positive_id, rank (from 1),
    negative_id, positive_score, negative_score. Ties go to the smaller vec_id. A positive
    with a negative score has no such rows. Of anchors with the same id the one with the greatest label
    and vector is used; other rows repeated under one id count as often as they occur.
    """
    known = lambda rows: rows.where(rows["label"].isNotNull()).select("vec_id", F.col("label").cast("long").alias("label"), "vector")
    rows = staged(known(vectors), "vectors")
    asked = staged(known(anchors).groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("a")).select("vec_id", "a.*"), "anchors")
    components = max(width(rows), width(asked), 2)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    codebooks = [fit_centres(half) for half in _halves(matrix(sample, components))]

    whole = F.struct(F.lit(0).cast("long").alias("key"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    positives = first_in_windows(rows, asked.withColumn("windows", F.array(whole)), codebooks, True, POSITIVES)
    positives = staged(positives.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    bound = lambda percent: F.col("positive_score") * percent / F.lit(100.0)
    window = F.struct(F.col("positive_score").alias("key"), bound(LEAST_PERCENT).alias("low"), bound(MOST_PERCENT).alias("high"))
    windows = positives.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(window).alias("windows"))
    negatives = first_in_windows(rows, staged(asked.join(windows, "vec_id"), "anchors"), codebooks, False, NEGATIVES)
    return positives.join(negatives.withColumnRenamed("key", "positive_score"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
