"""Hashes of word shingles, computed with numpy over many texts at once."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

SHINGLE_WORDS = 5
#: An odd number; powers of it, modulo 2 to the 64, weigh the bytes of a word and the words of a shingle.
BASE = 0x9E3779B97F4A7C15
#: The number whose product with ``BASE`` is 1, modulo 2 to the 64.
INVERSE = pow(BASE, -1, 1 << 64)
BREAKS = {0x20, *range(0x09, 0x0E)}
IN_WORD = bytes(byte not in BREAKS for byte in range(256))
#: What a byte counts for, A-Z as a-z; 255 stands in no UTF-8 text.
VALUES = bytes((byte + (33 if 65 <= byte <= 90 else 1)) % 256 for byte in range(256))
#: Bytes of text that are hashed together.
BYTES_AT_ONCE = 1 << 14


def powers(n: int, base: int = BASE) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2 to the 64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


#: Powers for most texts; those for longer ones are computed each time.
RISING, FALLING = powers(4 * BYTES_AT_ONCE), powers(4 * BYTES_AT_ONCE, INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each word, A-Z counting as a-z, and where each text's words begin and end."""
    raw = b" ".join(texts)
    n = len(raw)
    rising, falling = ((RISING, FALLING) if n <= len(RISING)
                       else (powers(n), powers(n, INVERSE)))
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = np.frombuffer(raw.translate(IN_WORD), bool)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    values = np.frombuffer(raw.translate(VALUES), np.uint8).astype(np.uint64)
    values *= rising[:n]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    # A byte's weight depends on its place in its word, not on the word's place in the text.
    return mix((sums[ends] - sums[starts]) * falling[starts]), bounds


def distinct(numbers: np.ndarray) -> np.ndarray:
    """The different ``numbers``, sorted; faster than ``np.unique`` on short arrays."""
    numbers = np.sort(numbers)
    new = np.ones(len(numbers), bool)
    np.not_equal(numbers[1:], numbers[:-1], out=new[1:])
    return numbers[new]


def hashed_together(texts: list[bytes], size: int) -> list[np.ndarray]:
    words, bounds = word_hashes(texts)
    weights = powers(size + 1)[1:]
    n_runs = max(0, len(words) - size + 1)
    runs = mix(sum((words[n:n + n_runs] * w for n, w in enumerate(weights)),
                   np.zeros(n_runs, np.uint64)))
    sets = []
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if hi - lo >= size:
            sets.append(distinct(runs[lo:hi - size + 1]))
        else:
            whole = (words[lo:hi] * weights[:hi - lo]).sum(keepdims=True, dtype=np.uint64)
            sets.append(mix(whole[:hi - lo]))
    return sets


def shingle_sets(texts: Iterable[str | None], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """For each text the distinct hashes of all runs of ``size`` words, sorted.

    A shorter text is one run; a text without words has none.
    """
    sets, held, n_bytes = [], [], 0
    for text in texts:
        held.append((text or "").encode("utf-8", "replace"))
        n_bytes += len(held[-1])
        if n_bytes >= BYTES_AT_ONCE:
            sets += hashed_together(held, size)
            held, n_bytes = [], 0
    return sets + hashed_together(held, size) if held else sets
