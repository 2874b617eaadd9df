"""A probabilistic suffix tree over the bytes of texts, and its use as an automaton.

Contexts are the last few bytes read. One is kept in the tree when it is frequent
enough and its next byte is distributed differently from what the next shorter
context says. Distributions are smoothed towards that shorter context. A text is
scored by the longest context kept at each place; the tree is compiled into a table
of states for that, so each byte costs one step.
"""

from __future__ import annotations

import numpy as np

from staylens.llm.words import END, Block

DEPTH = 5  # bytes of the longest context
LEAST_SHARE = 5e-5  # of all places; so at most 20,000 contexts of each length
LEAST_DIVERGENCE = 0.02  # bits between a context's next bytes and its parent's
PRIOR = 20.0  # places that the shorter context counts as
LANES = 4096


def grams(block: Block) -> np.ndarray:
    """The last ``DEPTH`` + 1 bytes at each byte of the texts and each end, packed (last byte lowest).

    The block must have ``DEPTH`` END bytes between texts.
    """
    data = block.data.astype(np.uint64)
    packed = np.zeros(len(data) - DEPTH, np.uint64)
    for k in range(DEPTH + 1):
        packed |= data[DEPTH - k : len(data) - k] << np.uint64(8 * k)
    ends = block.starts + block.lengths
    scored = block.data[DEPTH:] != END
    scored[ends - DEPTH] = True
    return packed[scored]


class SuffixTree:
    """Built from counts of (length, context packed like ``grams``, next byte)."""

    def __init__(self, lengths: np.ndarray, contexts: np.ndarray, symbols: np.ndarray, counts: np.ndarray):
        seen: dict[bytes, np.ndarray] = {}
        for length, context, symbol, n in zip(lengths.tolist(), contexts.tolist(), symbols.tolist(), counts.tolist()):
            key = context.to_bytes(8, "big")[8 - length :]
            if key not in seen:
                seen[key] = np.zeros(256)
            seen[key][symbol] = n
        root = seen.get(b"", np.zeros(256)) + 1
        self.next_byte = {b"": root / root.sum()}
        smoothed = dict(self.next_byte)
        for key in sorted(seen, key=len):
            if not key:
                continue
            shorter = smoothed[key[1:]]
            own = (seen[key] + PRIOR * shorter) / (seen[key].sum() + PRIOR)
            smoothed[key] = own
            if (own * np.log2(own / shorter)).sum() >= LEAST_DIVERGENCE:
                for k in range(len(key) + 1):  # a context's suffixes are in the tree too
                    self.next_byte.setdefault(key[k:], smoothed[key[k:]])

    def automaton(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Next state and log10 probability for each state and byte, and the state at a text's start."""
        states = {b"": 0}
        for key in sorted(self.next_byte, key=len):
            for k in range(1, len(key) + 1):
                states.setdefault(key[:k], len(states))
        order = sorted(states, key=len)
        states = {key: k for k, key in enumerate(order)}
        step = np.zeros((len(order), 256), np.int32)
        cost = np.zeros((len(order), 256), np.float32)
        shorter = np.zeros(len(order), np.int64)
        for k, key in enumerate(order):
            if k:
                shorter[k] = states[key[1:]] if key[1:] in states else step[shorter[states[key[:-1]]], key[-1]] if len(key) > 1 else 0
                step[k] = step[shorter[k]]
            cost[k] = np.log10(self.next_byte[key]) if key in self.next_byte else cost[shorter[k]]
            for byte in range(256):
                if (longer := key + bytes([byte])) in states:
                    step[k, byte] = states[longer]
        start = 0
        for _ in range(DEPTH):
            start = int(step[start, END])
        return step, cost, start


def log10_before(block: Block, step: np.ndarray, cost: np.ndarray, start: int) -> np.ndarray:
    """Sums of the bytes' log10 probabilities before each place of ``block.data``.

    The difference between two places of one text is the log10 probability of what lies
    between them. The bytes are cut into lanes that are read side by side. A state
    depends on the last ``DEPTH`` bytes alone, so each lane starts that much earlier to
    find its state.
    """
    data = block.data
    wide = max(1, -(-(len(data) - DEPTH) // LANES))
    lanes = -(-(len(data) - DEPTH) // wide)
    padded = np.append(data, np.full(lanes * wide + DEPTH - len(data), END, np.uint8))
    begin = np.arange(lanes) * wide
    state = np.full(lanes, start)
    flat_step, flat_cost = step.reshape(-1), cost.reshape(-1)
    out = np.empty((wide, lanes), np.float32)
    for k in range(-DEPTH, wide):
        at = state * 256 + padded[begin + (k + DEPTH)]
        if k >= 0:
            out[k] = flat_cost[at]
        state = flat_step[at].astype(np.int64)
    sums = np.cumsum(out.T.reshape(-1), dtype=np.float64)[: len(data) - DEPTH]
    return np.concatenate([np.zeros(DEPTH + 1), sums])
