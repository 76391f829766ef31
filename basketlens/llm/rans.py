"""Range asymmetric numeral system over token ids, with one static frequency table.

A block's tokens are dealt over ``LANES`` independent states that are coded side
by side, so numpy handles one token of every lane at a time. All lanes share one
stream of 32-bit words. At every checkpoint the states and the place in the
stream are noted, and decoding can start there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANES = 4096
# Frequencies add up to 2**PRECISION, so a table holds at most that many tokens.
PRECISION = 20
# States stay in [LOW, LOW * 2**32).
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
# Steps of all lanes between two checkpoints.
CHECK_STEPS = 128


@dataclass
class FrequencyTable:
    """Tokens in ascending order with frequencies of at least 1 that add up to ``2**PRECISION``."""

    tokens: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of_counts(cls, tokens: np.ndarray, counts: np.ndarray) -> FrequencyTable:
        """Frequencies in proportion to how often each token occurs in the corpus."""
        order = np.argsort(tokens)
        tokens, counts = np.asarray(tokens, np.int64)[order], np.asarray(counts, np.float64)[order]
        room = (1 << PRECISION) - len(tokens)
        if room < 0:
            raise ValueError(f"{len(tokens)} tokens do not fit a table of {1 << PRECISION}")
        frequencies = 1 + np.floor(counts / max(counts.sum(), 1) * room).astype(np.int64)
        if len(tokens):
            frequencies[counts.argmax()] += (1 << PRECISION) - frequencies.sum()
        return cls(tokens, frequencies)

    def __post_init__(self) -> None:
        self.share = self.frequencies.astype(np.uint64)
        self.start = np.concatenate(([0], np.cumsum(self.frequencies)[:-1])).astype(np.uint64)
        self.symbol_of = np.full(self.tokens[-1] + 1 if len(self.tokens) else 0, -1, dtype=np.int32)
        self.symbol_of[self.tokens] = np.arange(len(self.tokens))
        self.symbol_at = np.repeat(np.arange(len(self.tokens), dtype=np.int32), self.frequencies)
        self.common = int(self.frequencies.argmax()) if len(self.tokens) else 0


@dataclass
class Coded:
    """A block's words, and per checkpoint its first token, its place in the words and all lanes' states."""

    words: bytes
    checkpoints: list[tuple[int, int, bytes]]


def encode(ids: np.ndarray, table: FrequencyTable) -> Coded:
    """Code a block. The last step is filled up with the most common token, which the reader cuts off."""
    if len(ids) and (not len(table.tokens) or ids.max() > table.tokens[-1] or (table.symbol_of[ids] < 0).any()):
        raise ValueError("a token is missing from the frequency table")
    symbols = table.symbol_of[ids]
    steps = -(-len(ids) // LANES)
    rows = np.full(steps * LANES, table.common, dtype=np.int64)
    rows[: len(ids)] = symbols
    rows = rows.reshape(steps, LANES)
    state = np.full(LANES, LOW, dtype=np.uint64)
    parts, written, noted = [], 0, []
    most = np.uint64(63 - PRECISION)
    # The decoder runs forwards and undoes the encoder's last step first.
    for step in range(steps - 1, -1, -1):
        share = table.share[rows[step]]
        full = np.flatnonzero((state >> most) >= share)
        out = state[full]
        parts.append(out.astype("<u4"))
        written += len(out)
        state[full] = out >> WORD
        whole = state // share
        state = (whole << np.uint64(PRECISION)) + (state - whole * share) + table.start[rows[step]]
        if step % CHECK_STEPS == 0:
            noted.append((step * LANES, written, state.astype("<u8").tobytes()))
    words = b"".join(part.tobytes() for part in reversed(parts))
    return Coded(words, [(token, written - behind, states) for token, behind, states in reversed(noted)])


def decode(coded: Coded, table: FrequencyTable, length: int, first: int = 0) -> np.ndarray:
    """The tokens from place ``first`` to ``length`` of a block; decoding starts at the checkpoint before ``first``."""
    if first >= length:
        return np.zeros(0, dtype=np.int64)
    begin, at, states = max(c for c in coded.checkpoints if c[0] <= first)
    words = np.frombuffer(coded.words, "<u4")
    state = np.frombuffer(states, "<u8").astype(np.uint64)
    steps = -(-(length - begin) // LANES)
    symbols = np.empty((steps, LANES), dtype=np.int32)
    mask, shift = np.uint64((1 << PRECISION) - 1), np.uint64(PRECISION)
    for step in range(steps):
        slot = state & mask
        symbols[step] = own = table.symbol_at[slot]
        state = table.share[own] * (state >> shift) + slot - table.start[own]
        low = np.flatnonzero(state < LOW)
        state[low] = (state[low] << WORD) | words[at : at + len(low)]
        at += len(low)
    return table.tokens[symbols.reshape(-1)[first - begin : length - begin]]
