"""Benchmark items that occur inside documents, found by MinHash containment.

An item counts as contained when at least 80 % of its distinct five-word shingles
occur in the document. Items are partitioned by size, and each partition has its own
sketch length: the items' smallest shingle hashes (MinHash), one more than a
contained item of that size can miss. A document that contains an item therefore
holds at least one hash of its sketch, however long the document is, so the search
loses nothing. Every hit is verified on the shingles themselves. An item of one to four
words is a single shingle and looked up among the runs of that many words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.storage import staged
from staylens.llm.words import Block, blocks, runs

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BLOCK_OF_ITEMS = 16 << 20  # bytes of item texts broadcast at once, about
FILTER_LOG2 = 20

MATCHES = "array<struct<item_id: long, shared: int, shingles: int, words: int>>"


def shingles(text: str | None) -> set[bytes]:
    """Distinct shingles; a text of fewer words has one, all of it, and one without words has none."""
    words = (text or "").encode().lower().split()
    return {b" ".join(words[k : k + SHINGLE_WORDS]) for k in range(max(1, len(words) - SHINGLE_WORDS + 1))} if words else set()


def sketch_length(size: int) -> int:
    """Hashes kept for items of ``size`` shingles: those of the largest item of the same power of two."""
    largest = (1 << size.bit_length()) - 1
    return min(size, int(largest * (1 - CONTAINMENT) + 1e-9) + 1)


class Sketches:
    """Hashes of sketches in order, with the items that have each."""

    def __init__(self, owners: dict[int, list[int]]):
        self.hashes = np.array(sorted(owners), np.uint64)
        self.owners = [owners[h] for h in self.hashes.tolist()]
        self.may_be = np.zeros(1 << FILTER_LOG2, bool)
        self.may_be[self.hashes >> np.uint64(64 - FILTER_LOG2)] = True

    def candidates(self, hashes: np.ndarray, begin: np.ndarray) -> set[tuple[int, int]]:
        """(row, item) pairs that share a hash; ``begin`` has where each row's hashes begin."""
        likely = np.flatnonzero(self.may_be[hashes >> np.uint64(64 - FILTER_LOG2)])
        place = np.searchsorted(self.hashes, hashes[likely])
        hit = self.hashes[np.minimum(place, len(self.hashes) - 1)] == hashes[likely]
        rows = np.searchsorted(begin, likely[hit], side="right") - 1
        return {(row, item) for row, at in zip(rows.tolist(), place[hit].tolist()) for item in self.owners[at]}


class Items:
    """Sketches and shingles of a bounded set of items, by the length of their shingles."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        self.ids, self.shingles = ids, [shingles(t) for t in texts]
        self.words = [len((t or "").encode().split()) for t in texts]
        owners: dict[int, dict] = defaultdict(lambda: defaultdict(list))
        for block in blocks(pa.array(texts, pa.string())):
            hashes, begin = runs(*block.words(), SHINGLE_WORDS)
            for k, (a, b) in enumerate(zip(begin, begin[1:]), block.first):
                distinct = np.unique(hashes[a:b])
                for h in distinct[: sketch_length(len(distinct))].tolist():
                    owners[min(self.words[k], SHINGLE_WORDS)][h].append(k)
        self.sketches = {length: Sketches(found) for length, found in owners.items()}

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """For each text the items contained in it: id, shared shingles, shingles and words of the item."""
        out: list[list[tuple]] = [[] for _ in range(len(texts))]
        for block in blocks(texts):
            words = block.words()
            pairs = set().union(*(sketches.candidates(*runs(*words, length)) for length, sketches in self.sketches.items()))
            for row, item in sorted(pairs):
                wanted = self.shingles[item]
                shared = self._shared(block, row, wanted)
                if shared >= CONTAINMENT * len(wanted) - 1e-9:
                    out[block.first + row].append((self.ids[item], shared, len(wanted), self.words[item]))
        return out

    @staticmethod
    def _shared(block: Block, row: int, wanted: set[bytes]) -> int:
        begin = block.starts[row]
        text = b" " + block.data[begin : begin + block.lengths[row]].tobytes() + b" "
        return sum(b" " + s + b" " in text for s in wanted)


def item_blocks(items: DataFrame) -> Iterator[Items]:
    """``items`` (item_id, text) in blocks of bounded size, one at a time."""
    items = items.select(items["item_id"].cast("long"), items["text"])
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = int(size // BLOCK_OF_ITEMS) + 1
    for k in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).collect()
        yield Items([r[0] for r in rows], [r[1] for r in rows])


def contained_items(text: Column, sent: Broadcast) -> Column:
    """Items of a broadcast block contained in each whole text, as ``MATCHES``."""
    names = ("item_id", "shared", "shingles", "words")
    kind = pa.list_(pa.struct([("item_id", pa.int64()), *((name, pa.int32()) for name in names[1:])]))

    @F.arrow_udf(MATCHES)
    def matched(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(names, m)) for m in found] for found in sent.value.matches(texts)], kind)

    return matched(text)


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and item it contains: doc_id, item_id, shared, shingles, words, containment.

    The items are broadcast in blocks of bounded size. Each is held against every text
    and its result stored before the next. Null and empty texts contain nothing, and null
    or empty items are in no text. Items repeated under several ids are reported for
    each. ``words`` tells short items apart, which may be common phrases. Other columns of
    ``docs`` are ignored.
    """
    out = None
    for block in item_blocks(items):
        sent = docs.sparkSession.sparkContext.broadcast(block)
        found = staged(docs.select(docs["doc_id"], F.explode(contained_items(docs["text"], sent)).alias("m")).select("doc_id", "m.*"), "leaks")
        sent.destroy()
        out = found if out is None else out.unionByName(found)
    return out.withColumn("containment", F.col("shared") / F.col("shingles"))


def without_leaks(docs: DataFrame, items: DataFrame, least_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without the rows whose text contains an item of ``least_words`` words or more.

    Shorter items, null and empty texts take no row away. Of a benchmark in several
    blocks, what is left is stored after each.
    """
    sent = None
    for block in item_blocks(items):
        docs = docs if sent is None else staged(docs, "clean")
        sent = docs.sparkSession.sparkContext.broadcast(block)
        docs = docs.where(~F.exists(contained_items(docs["text"], sent), lambda m: m["words"] >= least_words))
    return docs
