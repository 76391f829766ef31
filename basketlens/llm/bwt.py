"""Burrows-Wheeler transforms of text shards, and their merge up to a fixed depth.

The merge never compares texts. It follows the place of every window in its shard's
transform, one preceding letter a round, and a stable sort by that letter turns groups
of windows with the same last ``h`` letters into groups with the same ``h + 1``. A window
alone in its group can't become a repeat and is left out of later rounds. Only places
are followed, so the groups do not depend on the sorted order of the suffixes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Transform:
    """A shard's suffix order with the letter before each suffix, and where that longer suffix ranks."""

    suffixes: np.ndarray
    ranks: np.ndarray
    letters: np.ndarray
    back: np.ndarray


def _numbered(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys, and each key's number among the distinct ones."""
    order = np.argsort(key, kind="stable")
    own = key[order]
    number = np.empty(len(key), dtype=np.int64)
    number[order] = np.concatenate(([0], np.cumsum(own[1:] != own[:-1])))
    return order, number


def transform(data: np.ndarray, depth: int) -> Transform:
    """The transform of ``data`` (bytes), read as a ring, with suffixes in order of ``depth`` letters at least."""
    n = len(data)
    key = np.zeros(n, dtype=np.uint64)
    for at in range(8):
        key = (key << np.uint64(8)) | np.roll(data, -at)
    order, number = _numbered(key)
    known = 8
    while known < depth and number.max() < n - 1:
        order, number = _numbered(number * n + np.roll(number, -known))
        known *= 2
    ranks = np.empty(n, dtype=np.int64)
    ranks[order] = np.arange(n)
    before = order - 1  # -1 is the last letter: the ring closes
    return Transform(order, ranks, data[before], ranks[before])


def repeats(shards: list[tuple[np.ndarray, np.ndarray]], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows repeat: (window, group) with a group for each string that occurs more than once.

    Each shard is its bytes and the places where windows of ``window`` bytes start.
    Windows are numbered through all shards in the order given.
    """
    made = [transform(data, window) for data, _ in shards]
    first = np.cumsum([0, *(len(t.letters) for t in made)])
    letters = np.concatenate([t.letters for t in made])
    back = np.concatenate([t.back + at for t, at in zip(made, first)])
    # A window grows from its end to its start, one letter before the other.
    at = np.concatenate([t.ranks[(starts + window) % len(data)] + f for t, f, (data, starts) in zip(made, first, shards)])
    number = np.argsort(at, kind="stable")
    at = at[number]
    group = np.zeros(len(at), dtype=np.int64)
    for _ in range(window):
        letter = letters[at]
        order = np.argsort(letter, kind="stable")
        letter, group, number, at = letter[order], group[order], number[order], back[at[order]]
        new = np.ones(len(at) + 1, dtype=bool)
        new[1:-1] = (letter[1:] != letter[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new[:-1])
        kept = ~(new[:-1] & new[1:])
        if not kept.all():
            at, group, number = at[kept], group[kept], number[kept]
        if not len(at):
            break
    return number, group
