"""Hashes of words and of runs of words, as NumPy arrays inside tasks."""

from __future__ import annotations

import numpy as np


def split_words(text: str | None, fold_case: bool = False) -> list[bytes]:
    """The words of a text as UTF-8: everything between spaces, tabs and line breaks. With
    ``fold_case``, A to Z become lower case. A null text has none."""
    raw = (text or "").encode()
    return (raw.lower() if fold_case else raw).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    import xxhash

    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def odd_numbers(count: int, seed: int) -> np.ndarray:
    """Fixed random odd multipliers."""
    return np.random.Generator(np.random.Philox(key=seed)).integers(0, 2**64, count, np.uint64) | np.uint64(1)


def hash_runs(hashes: np.ndarray, size: int, seed: int) -> np.ndarray:
    """The hash of every run of ``size`` words, from the hashes of the words."""
    total = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for i, factor in enumerate(odd_numbers(size, seed)):
        total += hashes[i:i + len(total)] * factor
    return mix(total)
