"""Words of whole texts as numpy arrays, many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from roomheat.llm.shingles import mix, powers

#: Texts are read in stretches of about so many bytes, cut at a space.
STRETCH_BYTES = 1 << 20
SPACE = 0x20


def stretches(raw: bytes) -> Iterator[tuple[int, bytes]]:
    """Start and content of consecutive parts of ``raw``; no word is cut."""
    start = 0
    while start < len(raw):
        end = raw.find(b" ", start + STRETCH_BYTES)
        end = len(raw) if end < 0 else end + 1
        yield start, raw[start:end]
        start = end


def word_edges(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a byte string begin and end; words have spaces between them."""
    in_word = np.concatenate([[False], raw != SPACE, [False]])
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    return edges[::2], edges[1::2]


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all ``texts``, and where each text's first word stands.

    The second array has one entry more than there are texts.
    """
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    starts, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for at, part in stretches(b" ".join(texts)):
        raw = np.frombuffer(part, np.uint8)
        first, end = word_edges(raw)
        if not len(first):
            continue
        # A byte's weight depends on its place in its word.
        place = np.arange(len(raw)) - np.repeat(
            np.append(0, first), np.diff(np.concatenate([[0], first, [len(raw)]])))
        values = (raw.astype(np.uint64) + np.uint64(1)) * powers(int(place.max()) + 1)[place]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
        starts.append(first + at)
        hashes.append(mix(sums[end] - sums[first]))
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)
