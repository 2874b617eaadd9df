"""Toxicity scores by a sparse logistic model over hashed words, word pairs and skip-grams.

The model is trained by FTRL-proximal updates: each coordinate has its own learning
rate, and L1 regularisation leaves most weights at exactly zero. Only the others are
sent to the workers that score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.labels import training_labels
from staylens.llm.words import Block, blocks, distinct, mixed

BUCKETS_LOG2 = 22
SAMPLE_ROWS = 20_000  # labelled documents to learn from, about; a table with fewer is used whole
PASSES = 3
LEAST_TEXTS = 3  # features of fewer sampled texts are left out
SCORE_LIMIT = 30.0
ALPHA, BETA, L1, L2 = 2.0, 1.0, 3.0, 1.0


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a block's words, neighbouring pairs and pairs with one word between, and the text of each."""
    words, bounds = block.words()
    of = np.repeat(np.arange(len(block.lengths)), np.diff(bounds))
    hashes, rows = [words], [of]
    for gap in (1, 2):
        same = of[gap:] == of[:-gap]
        hashes.append(mixed(words[:-gap][same] * np.uint64(2 * gap + 1) + words[gap:][same]))
        rows.append(of[gap:][same])
    return (np.concatenate(hashes) >> np.uint64(64 - BUCKETS_LOG2)).astype(np.int64), np.concatenate(rows)


def _distinct(buckets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each bucket once for each text, ordered by text."""
    both = distinct((rows << BUCKETS_LOG2) | buckets)
    return both & ((1 << BUCKETS_LOG2) - 1), both >> BUCKETS_LOG2


def fit(texts: pa.Array, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets with a weight and their weights; the last bucket, one past the others, is the intercept."""
    size = 1 << BUCKETS_LOG2
    found: list[np.ndarray] = []
    for block in blocks(texts):
        buckets, rows = _distinct(*features(block))
        cuts = np.searchsorted(rows, np.arange(1, len(block.lengths)))
        found += [x.astype(np.int32) for x in np.split(buckets, cuts)]
    seen = np.zeros(size, np.int32)
    for x in found:
        seen[x] += 1
    used = np.append(np.flatnonzero(seen >= LEAST_TEXTS), size)
    place = np.cumsum(seen >= LEAST_TEXTS, dtype=np.int32) - 1
    intercept = len(used) - 1
    examples = [np.append(place[x[seen[x] >= LEAST_TEXTS]], intercept) for x in found]
    z, n = np.zeros(len(used)), np.zeros(len(used))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for k in order.permutation(len(examples)):
            at = examples[k]
            w = weights(at)
            error = sigmoid(w.sum()) - labels[k]
            z[at] += error - (np.sqrt(n[at] + error**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += error**2
    w = weights(slice(None))
    kept = np.flatnonzero(w)
    return used[kept], w[kept]


def sigmoid(x: float | np.ndarray) -> float | np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -SCORE_LIMIT, SCORE_LIMIT)))


def score(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability that each text is toxic."""
    out = np.full(len(texts), weights[-1])
    for block in blocks(texts):
        buckets, rows = features(block)
        used = weights[buckets] != 0
        buckets, rows = _distinct(buckets[used], rows[used])
        out[block.first : block.first + len(block.lengths)] += np.bincount(rows, weights[buckets], len(block.lengths))
    return sigmoid(out)


def train(docs: DataFrame, labels: DataFrame, name: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights by bucket, learnt from about ``sample_rows`` labelled documents.

    The sample takes the ids with the smallest hashes, so it doesn't depend on the
    order of rows. Its labels are few and are broadcast; the texts are read in place
    and one task fits the model. Without any labelled document every score is near 0.
    """
    known = training_labels(labels, name)
    share = min(1.0, sample_rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = docs.select(docs["doc_id"], docs["text"]).join(F.broadcast(chosen), "doc_id")

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held).sort_by("doc_id")
        kept, w = fit(table["text"].combine_chunks(), table["label"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(w)], ["bucket", "weight"])

    found = texts.repartition(1).mapInArrow(fitted, "bucket long, weight double").toPandas()
    weights = np.zeros((1 << BUCKETS_LOG2) + 1, np.float32)
    weights[-1] = 0 if len(found) else -SCORE_LIMIT
    weights[found["bucket"]] = found["weight"]
    return weights


def toxicity(text: Column, docs: DataFrame, weights: np.ndarray) -> Column:
    """Score of each whole text, 0 to 1; null counts as empty, which has the intercept's score."""
    kept = np.flatnonzero(weights)
    sent = docs.sparkSession.sparkContext.broadcast((len(weights), kept, weights[kept]))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        size, at, values = sent.value
        dense = np.zeros(size, np.float32)
        dense[at] = values
        return pa.array(score(texts, dense))

    return scored(text)
