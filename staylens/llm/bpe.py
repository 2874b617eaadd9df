"""Byte-level BPE: whole texts to token ids and back, from a tokenizer's JSON file.

A word's parts are held side by side, as token ids, with the merge rank at each boundary
between two of them. The lowest rank is merged first, the leftmost of equal ones, by
deleting its boundary and looking up the two ranks beside it. For words of very many
bytes a heap replaces the scan for the minimum, with the same result.
"""

from __future__ import annotations

import heapq
import json
from array import array

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The split pattern of byte-level BPE vocabularies.
WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
SHORT_WORD = 200  # bytes; longer words are merged with a heap
REMEMBERED = 250_000  # words whose ids a worker remembers
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the file: itself where printable, else from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class BytePairs:
    """Vocabulary and merges of one tokenizer file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        letters = byte_letters()
        raw = {token: bytes(letters[c] for c in token) for token in spec["model"]["vocab"]}
        self.ids = {raw[token]: i for token, i in spec["model"]["vocab"].items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks = {(self.ids[raw[a]], self.ids[raw[b]]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [self.ids[raw[a] + raw[b]] for a, b in pairs]  # the token that each rank makes
        self.bytes = [self.ids.get(bytes([b])) for b in range(256)]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self._packed: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_packed": {}}

    def tokens(self, word: bytes) -> list[int]:
        """The token ids of one word."""
        if len(word) > SHORT_WORD:
            return self._long_tokens(word)
        rank, merged = self.ranks.get, self.merged
        parts = [self.bytes[b] for b in word]
        ranks = [rank(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < NEVER:
            i = ranks.index(lowest)
            del parts[i + 1], ranks[i]
            part = parts[i] = merged[lowest]
            if i:
                ranks[i - 1] = rank((parts[i - 1], part), NEVER)
            if i < len(ranks):
                ranks[i] = rank((part, parts[i + 1]), NEVER)
        return parts

    def _long_tokens(self, word: bytes) -> list[int]:
        size = len(word)
        parts: list[int | None] = [self.bytes[b] for b in word]  # by where they begin; None inside a part
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < size and (rank := self.ranks.get((parts[a], parts[b]))) is not None:
                heapq.heappush(heap, (rank, a, parts[a], parts[b]))

        for a in range(size - 1):
            offer(a, a + 1)
        while heap:
            rank, a, left, right = heapq.heappop(heap)
            b = after[a]
            if parts[a] != left or b >= size or parts[b] != right:
                continue  # one of the two parts has changed since
            parts[a], parts[b], after[a] = self.merged[rank], None, after[b]
            if after[a] < size:
                before[after[a]] = a
            offer(before[a], a)
            offer(a, after[a])
        return [part for part in parts if part is not None]

    def _pack(self, word: str) -> bytes:
        if len(self._packed) >= REMEMBERED:
            self._packed.clear()
        ids = array("I", self.tokens(word.encode())).tobytes()
        if len(word) <= SHORT_WORD:
            self._packed[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        known, pack = self._packed.get, self._pack
        specials = sorted(self.special, key=len, reverse=True)
        if not any(s in text for s in specials):
            return b"".join([known(w) or pack(w) for w in regex.findall(WORDS, text)])
        out = []
        for piece in regex.split("(" + "|".join(map(regex.escape, specials)) + ")", text):
            special = self.special.get(piece)
            out.append(special.to_bytes(4, "little") if special is not None else b"".join(known(w) or pack(w) for w in regex.findall(WORDS, piece)))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become U+FFFD, unknown ids nothing."""
        pieces = self.pieces
        return b"".join([pieces.get(i, b"") for i in memoryview(ids).cast("I")]).decode("utf-8", "replace")


class Tokenizer:
    """Column functions for one tokenizer file, whose tables are sent to every worker once."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self._pairs = spark.sparkContext.broadcast(BytePairs(file.read()))

    def encode(self, text: Column) -> Column:
        """Token ids of whole texts, packed as little-endian unsigned 32-bit integers; null counts as empty."""
        pairs = self._pairs

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            return pa.array([pairs.value.encode(t.as_py() or "") for t in texts], pa.binary())

        return encode.asNondeterministic()(text)  # so that a plan that uses the ids twice encodes once

    def decode(self, ids: Column) -> Column:
        """Texts of packed token ids; null counts as no ids."""
        pairs = self._pairs

        @F.arrow_udf("string")
        def decode(packed: pa.Array) -> pa.Array:
            return pa.array([pairs.value.decode(p.as_py() or b"") for p in packed], pa.string())

        return decode(ids)
