"""SimHash near-duplicates: fingerprints of word shingles, linked by Hamming distance.

Links are found by a binary trie joined with itself. Node pairs are traversed
together from the root, the bits in which they differ are counted, and a pair is
dropped once its count exceeds the budget. Two fingerprints within the budget agree
on one of ``budget + 1`` stretches of bits, so the trie is built once for each
stretch, with that stretch at the root, and its subtrees below the stretch are
joined independently of each other, spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from staylens.llm.components import components
from staylens.llm.storage import staged

SEED = 42
BITS = 64
FRONTIER = 1 << 18  # node pairs handled at once


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text: a bit is 1 if it is set in over half of the shingles' hashes.

    A text of fewer words has one shingle, all of it; a text of none has fingerprint 0.
    """
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.dtype(">u8"))
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[part : part + 65536].view(np.uint8)).reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int) -> Column:
    """``text_fingerprint`` of each text, as a signed long with the same bits."""

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        found = np.fromiter((text_fingerprint(t, shingle_words) for t in texts.to_pylist()), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return of_texts(text)


def joined_trie(values: np.ndarray, fixed: int, budget: int) -> np.ndarray:
    """For each of the sorted, distinct 64-bit ``values``, the place of the least value linked to it.

    Values are linked, directly or through others, if they agree in the first
    ``fixed`` bits and differ in ``budget`` bits at most. A trie node is a range of
    places that share their first bits. Pairs of nodes that are already linked
    throughout are not followed further, so dense groups don't cost all their pairs.
    """
    n = len(values)
    label = np.arange(n)
    top = values >> np.uint64(BITS - fixed)
    begin = np.flatnonzero(np.append(True, top[1:] != top[:-1]))
    end = np.append(begin[1:], n)
    many = end - begin > 1
    todo = [(fixed, np.stack([begin, end, begin, end, np.zeros_like(begin)])[:, many])]
    while todo:
        depth, pairs = todo.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            todo += [(depth, pairs[:, half:]), (depth, pairs[:, :half])]
            continue
        changes = np.append(0, np.cumsum(label[1:] != label[:-1]))
        a, b, c, d, errors = pairs
        linked = (changes[b - 1] == changes[a]) & (changes[d - 1] == changes[c]) & (label[a] == label[c])
        pairs = pairs[:, ~linked]
        a, b, c, d, errors = pairs
        small = ((b - a) * (d - c) <= 16) | (depth == BITS)
        _link(label, *_close(values, *pairs[:4, small], budget))
        pairs = pairs[:, ~small]
        if pairs.shape[1]:
            todo.append((depth + 1, _children(values, pairs, depth, budget)))
    return label


def _children(values: np.ndarray, pairs: np.ndarray, depth: int, budget: int) -> np.ndarray:
    """Pairs of the nodes one bit further down, without empty nodes and pairs over the budget."""
    a, b, c, d, errors = pairs
    bit = np.uint64(1 << (BITS - 1 - depth))
    above = ~np.uint64((1 << (BITS - depth)) - 1)
    ab = np.searchsorted(values, (values[a] & above) | bit)
    cd = np.searchsorted(values, (values[c] & above) | bit)
    twice = a == c  # a node with itself: one of the two mixed pairs is enough
    down = np.concatenate(
        [
            np.stack([a, ab, c, cd, errors]),
            np.stack([ab, b, cd, d, errors]),
            np.stack([a, ab, cd, d, errors + 1]),
            np.stack([ab, b, c, cd, errors + 1])[:, ~twice],
        ],
        axis=1,
    )
    return down[:, (down[0] < down[1]) & (down[2] < down[3]) & (down[4] <= budget)]


def _close(values: np.ndarray, a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all values of small node pairs that differ in ``budget`` bits at most."""
    wide = d - c
    size = (b - a) * wide
    of = np.repeat(np.arange(len(a)), size)
    k = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)
    i, j = a[of] + k // wide[of], c[of] + k % wide[of]
    near = (i != j) & (np.bitwise_count(values[i] ^ values[j]) <= budget)
    return i[near], j[near]


def _link(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked places the least label among them; labels point to places that are their own label."""
    while len(i):
        x, y = label[i], label[j]
        apart = x != y
        i, j, x, y = i[apart], j[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(label, further := label[label]):
            label[:] = further


def fingerprint_links(prints: DataFrame, budget: int) -> DataFrame:
    """Edges (u, v) that connect the distinct ``fingerprint`` values within ``budget`` bits of each other.

    Not every link is returned, but values are connected by the edges exactly if they
    are connected by links: a task returns one edge for each value at most.
    """
    stretches = budget + 1
    fixed = BITS // stretches
    turned = F.explode(F.array(*[F.struct(F.lit(k).alias("turn"), _rotated(F.col("fingerprint"), k * fixed).alias("value")) for k in range(stretches)]))
    tries = prints.select(turned.alias("t")).select("t.turn", "t.value", F.shiftrightunsigned("t.value", BITS - fixed).alias("subtree"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b["turn"].to_numpy(), b["value"].to_numpy()) for b in batches]
        if not held:
            return
        turns, values = (np.concatenate(x) for x in zip(*held))
        for k in range(stretches):
            found = np.sort(values[turns == k].view(np.uint64))
            if len(found) < 2:
                continue
            label = joined_trie(found, fixed, budget)
            moved = np.flatnonzero(label != np.arange(len(found)))
            back = np.uint64(k * fixed)
            ends = [(x >> back) | (x << np.uint64((BITS - k * fixed) % BITS)) if k else x for x in (found[moved], found[label[moved]])]
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in ends], ["u", "v"])

    return tries.repartition("turn", "subtree").select("turn", "value").mapInArrow(join, "u long, v long")


def _rotated(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, BITS - bits)) if bits else value


def near_duplicates(docs: DataFrame, shingle_words: int, budget: int) -> DataFrame:
    """One row for each row of ``docs``: doc_id, fingerprint (long) and component_id.

    component_id is the least doc_id among all documents connected by fingerprints
    that differ in ``budget`` bits at most. Null and empty texts have fingerprint 0
    and are linked like any other. Null ids never name a component; it is null where
    all its ids are. Other columns of ``docs`` are ignored.
    """
    rows = staged(docs.select("doc_id", fingerprint(docs["text"], shingle_words).alias("fingerprint")), "fingerprints")
    prints = staged(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "prints")
    roots = components(fingerprint_links(prints, budget)).withColumnRenamed("node", "fingerprint")
    linked = prints.join(roots, "fingerprint")
    least = linked.groupBy("root").agg(F.min("first_id").alias("least_id"))
    named = linked.join(least, "root").select("fingerprint", "least_id")
    ids = prints.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("least_id", "first_id").alias("component_id"))
    return rows.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")
