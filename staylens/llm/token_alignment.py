"""How the tokens of two tokenizers cover the same texts.

Tokenizer A is a byte-level BPE file of the ``tokenizers`` library, B a ``sentencepiece``
model. The character offsets of A and the spans of B say where most tokens end. Where a
character of several bytes is split, the offsets only name the whole character; there the
tokens' own bytes give the exact place. Places where tokens of both end cut a text into
groups, and an A and a B token that share bytes are linked.

Neither tokenizer joins a space or line break with what stands before it, nor a letter with
a full stop or comma, so a text falls into words that are aligned once and remembered. Two ids' links are counted over all texts.
Counts of the most frequent pairs are broadcast; the other pairs of each text are joined
with theirs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.bpe import byte_letters
from staylens.llm.storage import staged

CUT = r"(?<=\S)[ \n]|(?<=[A-Za-z0-9])[.,]"  # tokens don't reach across the places before these
WORD = re.compile(rf"[ \n]?[A-Za-z0-9]+(?=[ \n.,])|[.,](?=[ \n])|.(?:(?!{CUT}).)*", re.DOTALL)
REMEMBERED = 300_000  # words, at least; twice as many at most
LONG_WORD = 200  # characters from which a word is not remembered
ALIGNED = 1 << 18  # characters of new words aligned at once, about
FREQUENT_SHARE = 2.0**-20  # of all links; so at most a million pairs are broadcast
NOTHING = (0, b"", b"")
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def ends_in_bytes(coarse: np.ndarray, inside: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Byte at which each token ends.

    ``coarse`` has it for tokens that end where a character ends. ``inside`` marks the
    others, which end their own ``sizes`` in bytes after the token before them.
    """
    total = np.append(0, np.cumsum(sizes))
    exact = np.maximum.accumulate(np.where(inside, 0, np.arange(1, len(sizes) + 1)))  # 1 + place of the last such token
    return np.append(0, coarse)[exact] + total[1:] - total[exact]


class Pieces:
    """The tokens of one tokenizer by id: their bytes, and their ids as text."""

    def __init__(self, pieces: dict[int, bytes]):
        self.size = np.zeros(max(pieces) + 1, np.int64)
        self.size[list(pieces)] = list(map(len, pieces.values()))
        self.bytes = np.frombuffer(b"".join([pieces[i] for i in sorted(pieces)]), np.uint8)
        self.begin = np.cumsum(self.size) - self.size
        self.names = [str(i).encode() for i in range(len(self.size))]

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of these tokens, one after the other."""
        size = self.size[ids]
        return self.bytes[np.arange(size.sum()) + np.repeat(self.begin[ids] - np.cumsum(size) + size, size)]


class TwoTokenizers:
    """Aligned words of two tokenizers, from the contents of their files.

    A word is remembered as the number of its A tokens, its groups as text, and its links
    as packed pairs of ids. A word whose tokens don't give back its bytes has no tokens:
    ``NOTHING``.
    """

    def __init__(self, byte_bpe: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto
        from tokenizers import Tokenizer

        self.tokenizer_a = Tokenizer.from_str(byte_bpe)
        self.tokenizer_a.encode_special_tokens = True
        self.tokenizer_a.no_truncation()
        self.tokenizer_a.no_padding()
        letters = byte_letters()
        self.a = Pieces({i: bytes(letters.get(c, 0) for c in token) for token, i in self.tokenizer_a.get_vocab(with_added_tokens=False).items()})
        model = ModelProto.FromString(pieces)
        model.normalizer_spec.add_dummy_prefix = False  # the texts have their leading space already
        self.tokenizer_b = b = SentencePieceProcessor(model_proto=model.SerializeToString())
        plain = {i: b.id_to_piece(i).replace("\u2581", " ").encode() for i in range(len(b)) if not b.is_byte(i)}
        self.b = Pieces(plain | {i: bytes([int(b.id_to_piece(i)[3:-1], 16)]) for i in range(len(b)) if b.is_byte(i)})
        self.whole = any(re.search(CUT, p.decode()) for p in plain.values())  # then texts don't fall into words
        text = [[name + end for name in self.a.names + self.b.names] for end in (b",", b"|", b";")]
        self.names = sum(text, [])
        self.name_sizes = np.array(list(map(len, self.names)))
        self.words_known: dict[str, tuple] = {}
        self.older: dict[str, tuple] = {}

    def words(self, text: str) -> list[str]:
        return [text] if self.whole else WORD.findall(text)

    def align(self, words: list[str]) -> list[tuple]:
        """Align new words, all of which may stand next to each other without sharing a token."""
        text = "".join(words)
        encoded = self.tokenizer_a.encode(text, add_special_tokens=False)
        spans = np.fromiter(chain.from_iterable([(p.id, p.begin, p.end) for p in self.tokenizer_b.encode(text, return_type="proto").pieces]), np.int64)
        ids_a, (ids_b, begin_b, end_b) = np.array(encoded.ids, np.int64), spans.reshape(-1, 3).T
        raw = np.frombuffer(text.encode(), np.uint8)
        if "\u2581" in text or not all(np.array_equal(raw, pieces.joined(ids)) for pieces, ids in ((self.a, ids_a), (self.b, ids_b))):
            half = len(words) // 2
            return self.align(words[:half]) + self.align(words[half:]) if half else [NOTHING]
        letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        at = np.append(0, np.cumsum(1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF)))  # byte at which each character begins
        begin, end = np.fromiter(chain.from_iterable(encoded.offsets), np.int64).reshape(-1, 2).T
        shared = np.append(begin[1:] < end[:-1], False)[: len(end)]  # the next token has a part of the same character
        ends_a = ends_in_bytes(at[end], shared, self.a.size[ids_a])
        ends_b = ends_in_bytes(end_b, begin_b == end_b, self.b.size[ids_b])
        word_ends = at[np.cumsum(list(map(len, words)))]
        return self._cut(word_ends, ids_a, ends_a, ids_b, ends_b)

    def _cut(self, word_ends: np.ndarray, ids_a: np.ndarray, ends_a: np.ndarray, ids_b: np.ndarray, ends_b: np.ndarray) -> list[tuple]:
        ends = np.union1d(ends_a, ends_b)  # the bytes up to each of these belong to one token of each: a link
        links = (ids_a[np.searchsorted(ends_a, ends)] << 32 | ids_b[np.searchsorted(ends_b, ends)]).tobytes()
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)
        part = np.append(2 * np.searchsorted(both, ends_a), 2 * np.searchsorted(both, ends_b) + 1)  # a group's A tokens, then its B tokens
        order = np.argsort(part, kind="stable")
        part, ids = part[order], np.append(ids_a, ids_b + len(self.a.names))[order]
        last = np.append(part[1:] != part[:-1], True)
        names = np.where(last, 1 + part % 2, 0) * (len(self.names) // 3) + ids
        text = b"".join(map(self.names.__getitem__, names.tolist()))
        size = np.append(0, np.cumsum(self.name_sizes[names]))
        group_ends = np.searchsorted(both, word_ends, side="right")
        text_ends = size[np.searchsorted(part, 2 * group_ends)].tolist()
        link_ends = (8 * np.searchsorted(ends, word_ends, side="right")).tolist()
        n_a = np.diff(np.searchsorted(ends_a, word_ends, side="right"), prepend=0).tolist()
        return list(zip(n_a, map(text.__getitem__, map(slice, [0, *text_ends], text_ends)), map(links.__getitem__, map(slice, [0, *link_ends], link_ends))))

    def aligned(self, texts: list[list[str]]) -> Iterator[list[tuple]]:
        """The aligned words of each text."""
        if len(self.words_known) > REMEMBERED:
            self.words_known, self.older = {}, self.words_known
        known = self.words_known
        missing = set().union(*texts).difference(known)
        known.update((w, self.older[w]) for w in missing & self.older.keys())
        new = [w for w in missing if w not in known]
        apart = {w for w in new if self.whole or w[-1].isspace() or w[0] in ".,"}  # tokens could join these with any neighbour
        for group in [*([w] for w in apart), [w for w in new if w not in apart]]:
            known.update(zip(group, self.align(group) if group else []))
        yield from ([*map(known.__getitem__, words)] for words in texts)
        for word in new:
            if len(word) > LONG_WORD:
                del known[word]


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    """Texts (null counts as empty) in lists of bounded length, or of one long text."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= ALIGNED:
            yield held
            held, size = [], 0
    if held:
        yield held


def _summed_up(rows: list[tuple]) -> tuple:
    """Counts, digest of the groups, and distinct links with their numbers, of one text's words."""
    tokens, groups, links = zip(*rows) if rows else ((0,), (), ())
    if 0 in tokens:
        return 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
    text, found = b"".join(groups)[:-1], np.frombuffer(b"".join(links), np.int64)
    n_a, n_groups = sum(tokens), text.count(b";") + 1
    n_b = text.count(b",") + 2 * n_groups - n_a  # ids stand between commas, bars and semicolons
    return n_a, n_b, n_groups, len(found), sha256(text).hexdigest(), *np.unique(found, return_counts=True)


class Alignment:
    """Aligns the texts of a table with the tokenizer files ``byte_bpe`` and ``pieces``."""

    def __init__(self, spark: SparkSession, byte_bpe: str, pieces: str):
        with open(byte_bpe, encoding="utf-8") as a, open(pieces, "rb") as b:
            self._files = spark.sparkContext.broadcast((a.read(), b.read()))

    def aligned(self, docs: DataFrame) -> DataFrame:
        """One row for each row of ``docs``: doc_id, ``COUNTS``, groups_sha256, links (distinct id pairs, packed), times."""
        files = self._files
        kinds = ", ".join(f"{c} long" for c in COUNTS)

        def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            both = _loaded(files)
            for batch in batches:
                first = 0
                for texts in _blocks(batch["text"]):
                    # A space goes first, as B puts it there by itself; an empty text has no tokens.
                    words = both.aligned([both.words(" " + t) if t else [] for t in texts])
                    *counts, digests, links, times = zip(*map(_summed_up, words))
                    cuts = pa.array(np.append(0, np.cumsum(list(map(len, links)))), pa.int32())
                    listed = [pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(x), kind)) for x, kind in ((links, pa.int64()), (times, pa.int32()))]
                    columns = [batch["doc_id"].slice(first, len(texts)), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests), *listed]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "groups_sha256", "links", "times"])
                    first += len(texts)

        kind = docs.schema["doc_id"].dataType.simpleString()
        return docs.select(docs["doc_id"], docs["text"]).mapInArrow(align, f"doc_id {kind}, {kinds}, groups_sha256 string, links array<long>, times array<int>")

    def report(self, docs: DataFrame) -> DataFrame:
        """Alignment of every text, with how usual its links are in all of ``docs``.

        One row for each row of ``docs``: doc_id, n_a and n_b (tokens), n_groups, n_links,
        n_best (links whose id pair is the most frequent one of its B id, ties included),
        count_sum (the pairs' counts summed over the links) and groups_sha256 (digest of
        the groups as text, ``a1,a2|b1;a3|b2,b3``). Null and empty texts, and texts that one
        of the tokenizers can't give back byte by byte, have no tokens: zeros and ''. Other
        columns of ``docs`` are ignored.
        """
        rows = staged(self.aligned(docs).withColumn("row", F.monotonically_increasing_id()), "alignment")
        return _with_counts(rows)


def _with_counts(rows: DataFrame) -> DataFrame:
    each = F.inline(F.arrays_zip(F.col("links").alias("link"), F.col("times").alias("times")))
    counts = rows.select(each).groupBy("link").agg(F.sum("times").alias("n"))
    same_b = Window.partitionBy(F.col("link").bitwiseAND(0xFFFFFFFF))  # a row for each A id at most
    pairs = staged(counts.withColumn("best", F.col("n") == F.max("n").over(same_b)), "pairs")
    total = pairs.agg(F.sum("n")).first()[0] or 0
    often = pairs.where(F.col("n") >= FREQUENT_SHARE * total).toArrow().combine_chunks().sort_by("link")
    sent = rows.sparkSession.sparkContext.broadcast([often[c].to_numpy() for c in ("link", "n", "best")])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = sent.value
        for batch in batches:
            bounds = batch["links"].offsets.to_numpy()
            links, times = (batch[c].flatten().to_numpy() for c in ("links", "times"))
            of = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            place = np.minimum(np.searchsorted(known, links), max(len(known) - 1, 0))
            found = known[place] == links if len(known) else np.zeros(len(links), bool)
            at, weight = place[found], times[found].astype(np.int64)
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], of[found], weight * best[at])
            np.add.at(sums[1], of[found], weight * n[at])
            cuts = pa.array(np.append(0, np.cumsum(np.bincount(of[~found], minlength=batch.num_rows))), pa.int32())
            rare = [pa.ListArray.from_arrays(cuts, pa.array(x[~found])) for x in (links, times)]
            yield pa.RecordBatch.from_arrays([batch["row"], *map(pa.array, sums), *rare], ["row", "best", "sum", "links", "times"])

    weighed = staged(rows.select("row", "links", "times").mapInArrow(weigh, "row long, best long, sum long, links array<long>, times array<int>"), "weighed")
    rare = (
        weighed.select("row", each)
        .join(pairs, "link")
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum"))
    )
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).cast("long")
    sums = weighed.select("row", "best", "sum").join(rare, "row", "left").select("row", plus("best", "more_best").alias("n_best"), plus("sum", "more_sum").alias("count_sum"))
    return rows.drop("links", "times").join(sums, "row").select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")


@lru_cache(maxsize=1)
def _loaded(files) -> TwoTokenizers:
    return TwoTokenizers(*files.value)
