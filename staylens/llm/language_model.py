"""Probabilities of texts under a model learnt from a corpus.

Words are predicted by a probabilistic suffix tree over bytes, which knows how words
are spelled after what came before, and by how often each word occurs:

    P(word) = (count + (types + 1) * P_tree(word)) / (tokens + types + 1)

So words that training never saw share a fixed part by their spelling, and all words
together have a probability of one at most. The end of a text is a token too. Counts cover every training text. Words frequent
enough to be few are broadcast with the tree; the other words of each text are joined
with their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.storage import staged
from staylens.llm.suffix_tree import DEPTH, LEAST_SHARE, SuffixTree, grams, log10_before
from staylens.llm.words import blocks, tallied

FREQUENT_SHARE = 2.0**-21  # of all tokens; so at most 2 million words are broadcast
HELD = 1 << 22  # distinct words and grams a task holds before it hands them on
END_TOKEN = -1  # key of the end of a text among word hashes
WORD, GRAM = 0, 1


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, ends and grams of the texts of one task, pre-aggregated."""
    held: dict[int, list] = {WORD: [], GRAM: []}
    size = 0

    def merged() -> Iterator[pa.RecordBatch]:
        for kind, parts in held.items():
            if parts:
                keys, counts = tallied(*(np.concatenate(x) for x in zip(*parts)))
                for k in range(0, len(keys), 1 << 18):
                    part = slice(k, k + (1 << 18))
                    kinds = np.full(len(keys[part]), kind, np.int8)
                    yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(keys[part].view(np.int64)), pa.array(counts[part])], ["kind", "key", "n"])
                parts.clear()

    for batch in batches:
        for block in blocks(batch["text"], DEPTH, b" "):
            words = np.append(block.words()[0], np.full(len(block.lengths), END_TOKEN, np.int64).view(np.uint64))
            held[WORD].append(tallied(words))
            held[GRAM].append(tallied(grams(block)))
            size += len(held[WORD][-1][0]) + len(held[GRAM][-1][0])
            if size > HELD:
                yield from merged()
                size = 0
    yield from merged()


@dataclass
class LanguageModel:
    """What a corpus taught: the tree, the totals and the counts of all words."""

    tree: SuffixTree
    tokens: int
    types: int
    counts: DataFrame  # word (hash), n

    def log10(self, count: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """log10 probability of tokens with these counts (1 at least) and these log10 probabilities in the tree."""
        return np.log10(count + (self.types + 1) * 10.0**spelled) - np.log10(self.tokens + self.types + 1)


def train(docs: DataFrame) -> LanguageModel:
    """Learn from the whole ``text`` of every row (null counts as empty)."""
    parts = docs.select(docs["text"]).mapInArrow(_counted, "kind byte, key long, n long")
    counts = staged(parts.groupBy("kind", "key").agg(F.sum("n").alias("n")), "counts")
    words = counts.where(F.col("kind") == WORD).select(F.col("key").alias("word"), "n")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    return LanguageModel(_tree(counts.where(F.col("kind") == GRAM)), total[0], total[1], words)


def _tree(counts: DataFrame) -> SuffixTree:
    """The suffix tree of the contexts with at least ``LEAST_SHARE`` of all places."""
    places = counts.agg(F.sum("n")).first()[0] or 0
    cut = F.explode(F.array(*[F.struct(F.lit(d).alias("length"), F.col("key").bitwiseAND((1 << 8 * (d + 1)) - 1).alias("key")) for d in range(DEPTH + 1)]))
    by_length = counts.select(cut.alias("c"), "n").groupBy("c.length", "c.key").agg(F.sum("n").alias("n"))
    context = F.shiftrightunsigned("key", 8)
    after = by_length.select("length", context.alias("context"), F.col("key").bitwiseAND(255).alias("symbol"), "n")
    frequent = (
        after.groupBy("length", "context")
        .agg(F.sum("n").alias("total"), F.collect_list(F.struct("symbol", "n")).alias("next"))  # 256 at most
        .where(F.col("total") >= LEAST_SHARE * places)
    )
    rows = frequent.select("length", "context", F.inline("next")).toPandas()
    return SuffixTree(*(rows[c].to_numpy() for c in ("length", "context", "symbol", "n")))


def text_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_tokens, n_known, base_score, score.

    ``score`` is the log10 probability of the whole text, its end included, and
    ``base_score`` that under word frequencies alone, each plus 0.1. Null counts as
    empty, a text of one token. Other columns of ``docs`` are ignored.
    """
    least = FREQUENT_SHARE * model.tokens
    often = model.counts.where(F.col("n") >= least).toPandas().sort_values("word")
    tokens, types = model.tokens, model.types
    mix = LanguageModel(None, tokens, types, None)
    sent = docs.sparkSession.sparkContext.broadcast((often["word"].to_numpy(), often["n"].to_numpy(), *model.tree.automaton()))
    base_total = float(np.log10(tokens + 0.1 * (types + 1)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts, *automaton = sent.value
        for batch in batches:
            for block in blocks(batch["text"], DEPTH, b" "):
                before = log10_before(block, *automaton)
                begin, end = block.spans()
                hashes, bounds = block.words()
                n = len(block.lengths)
                ends = block.starts + block.lengths
                keys = np.append(hashes.view(np.int64), np.full(n, END_TOKEN))
                spelled = np.append(before[end + 1] - before[begin], before[ends + 1] - before[ends])
                rows = np.append(np.repeat(np.arange(n), np.diff(bounds)), np.arange(n))
                place = np.minimum(np.searchsorted(words, keys), max(len(words) - 1, 0))
                found = words[place] == keys if len(words) else np.zeros(len(keys), bool)
                count = counts[place[found]]
                summed = lambda x: np.bincount(rows[found], x, n).astype(np.float64)
                rare = np.argsort(rows[~found], kind="stable")
                cuts = np.append(0, np.cumsum(np.bincount(rows[~found], minlength=n))).astype(np.int32)
                listed = lambda x: pa.ListArray.from_arrays(pa.array(cuts), pa.array(x[~found][rare]))
                ids = batch["doc_id"].slice(block.first, n)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids,
                        pa.array(np.diff(bounds) + 1),
                        pa.array(np.bincount(rows[found], minlength=n)),
                        pa.array(summed(np.log10(count + 0.1))),
                        pa.array(summed(mix.log10(count, spelled[found]))),
                        listed(keys),
                        listed(spelled.astype(np.float32)),
                    ],
                    ["doc_id", "n_tokens", "known", "base", "score", "rare", "spelled"],
                )

    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, known long, base double, score double, rare array<long>, spelled array<float>"
    parts = docs.select(docs["doc_id"], docs["text"]).mapInArrow(scored, kinds).withColumn("row", F.monotonically_increasing_id())
    parts = staged(parts, "scores")
    others = parts.select("row", F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("spelled").alias("spelled"))))
    count = F.coalesce("n", F.lit(0))
    weight = F.log10(F.col("n") + F.lit(types + 1.0) * F.pow(F.lit(10.0), "spelled"))
    unseen = F.col("spelled") + F.lit(float(np.log10(types + 1)))  # the power of a long word's would be 0
    chance = F.coalesce(weight, unseen) - F.lit(float(np.log10(tokens + types + 1)))
    rest = (
        others.join(model.counts, "word", "left")
        .groupBy("row")
        .agg(F.count("n").alias("more"), F.sum(F.log10(count + 0.1)).alias("more_base"), F.sum(chance).alias("more_score"))
    )
    both = parts.drop("rare", "spelled").join(rest, "row", "left")
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return both.select(
        "doc_id",
        "n_tokens",
        plus("known", "more").alias("n_known"),
        (plus("base", "more_base") - F.col("n_tokens") * base_total).alias("base_score"),
        plus("score", "more_score").alias("score"),
    )
