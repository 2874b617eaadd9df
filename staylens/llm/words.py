"""Words of many texts at once, as hashes in NumPy arrays.

A word is a run of bytes other than the space and the control characters tab to
carriage return; A to Z count as a to z. Texts are handled in blocks of whole
texts, so memory follows the block size (or the longest text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SPACE, END = 0x20, 0xFF  # 0xFF never occurs in UTF-8, so it can end a text
_BASE = 0x9E3779B97F4A7C15 | 1


@dataclass
class Block:
    """Consecutive texts: lower-cased words joined by one space, END bytes before each text and after the last."""

    first: int  # row of the first text
    data: np.ndarray  # bytes
    starts: np.ndarray  # where each text begins
    lengths: np.ndarray  # bytes of each text

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each word begins and ends in ``data``."""
        apart = (self.data == SPACE) | (self.data == END)
        edge = np.flatnonzero(apart[1:] != apart[:-1]) + 1
        return edge[0::2], edge[1::2]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash for each word, and where each text's words begin (one entry more than texts)."""
        begin, end = self.spans()
        powers, inverses = _powers(1 << int(len(self.data)).bit_length())
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_VALUES[self.data] * powers[: len(self.data)], out=total[1:])
        hashes = mixed((total[end] - total[begin]) * inverses[begin])
        return hashes, np.append(np.searchsorted(begin, self.starts), len(begin))


def blocks(texts: pa.Array, pad: int = 1, after_word: bytes = b"", size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut ``texts`` (null counts as empty) into blocks with ``pad`` END bytes between texts.

    ``after_word`` is put after a text's last word; a space there ends each word alike.
    """
    rows: list[bytes] = []
    first = held = 0
    gap = bytes([END]) * pad

    def block() -> Block:
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        starts = pad + np.cumsum(lengths + pad) - (lengths + pad)
        return Block(first, np.frombuffer(gap + gap.join(rows) + gap, np.uint8), starts, lengths)

    for row, text in enumerate(texts):
        words = b" ".join((text.as_py() or "").encode().lower().split())
        words += after_word if words else b""
        if rows and held + len(words) > size:
            yield block()
            rows, first, held = [], row, 0
        rows.append(words)
        held += len(words) + pad
    if rows:
        yield block()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA3B195354A39B70D)
    return x ^ (x >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """The values in order, each once."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def tallied(values: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order and how often each occurs, or the sums of their ``counts``."""
    if counts is None:
        values = np.sort(values)
    else:
        order = np.argsort(values)
        values, counts = values[order], counts[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    if counts is None:
        return values[first], np.diff(np.append(first, len(values)))
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


def runs(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words inside one text, and where each text's runs begin.

    A text of fewer words (but at least one) has a single run, the whole text.
    """
    count = np.diff(bounds)
    of = np.where(count > 0, np.maximum(count - n + 1, 1), 0)
    begin = np.append(0, np.cumsum(of))
    at = np.arange(begin[-1]) - np.repeat(begin[:-1], of) + np.repeat(bounds[:-1], of)
    last = np.repeat(bounds[1:], of)
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        inside = at + k < last
        word = hashes[np.minimum(at + k, max(len(hashes) - 1, 0))] if len(hashes) else out
        out = np.where(inside, mixed(out * np.uint64(3) + word), out)
    return out, begin


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(n - 1, b, np.uint64)), dtype=np.uint64) for b in (_BASE, inverse))


_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
