"""The formulas of modified Kneser-Ney smoothing, on whole arrays."""

from __future__ import annotations

import numpy as np


def discounts(n1: float, n2: float, n3: float, n4: float) -> np.ndarray:
    """What to take off a count of 0, 1, 2 and 3 or more.

    ``n1`` to ``n4`` are how many n-grams have a count of 1 to 4.  Counts that
    are too few for an estimate get the usual absolute discount of 0.75.
    """
    if min(n1, n2, n3, n4) <= 0:
        return np.array([0.0, 0.75, 0.75, 0.75])
    y = n1 / (n1 + 2 * n2)
    d = np.array([0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(d, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.9])


def counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5]


def lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``wanted`` in the sorted ``keys``, and whether each is there."""
    if len(keys) == 0:
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit key for each pair of hashed words; the order matters."""
    with np.errstate(over="ignore"):
        return (first ^ (first >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25) + second


def previous_words(words: np.ndarray, n_words: np.ndarray, start: np.uint64) -> np.ndarray:
    """The word before each word, ``start`` at the beginning of a text."""
    before = np.empty_like(words)
    before[1:] = words[:-1]
    firsts = np.cumsum(n_words) - n_words
    before[firsts[n_words > 0]] = start
    return before
