"""Hashes of all words of many texts at once."""

from __future__ import annotations

import numpy as np

POWERS = np.cumprod(np.full(64, 0x100000001B3, np.uint64))
MIXER = np.uint64(0x9E3779B97F4A7C15)


VISIBLE = np.arange(256) > 32
# Letters and digits, and all bytes of characters beyond ASCII.
ALPHANUMERIC = np.array([code > 127 or chr(code).isalnum() for code in range(256)])


def hashed_words(texts: list[str], inner: np.ndarray = VISIBLE, beginnings: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """Hashes of every word of the lower-cased texts, and the number of words up to the end of each text.

    A word is a run of bytes for which ``inner`` holds. The hashes are 64-bit, in reading order. For
    each number in ``beginnings`` there is one more array, with hashes of the words' first so many bytes.
    """
    encoded = [text.lower().encode("utf-8", "surrogatepass") for text in texts]
    octets = np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n", np.uint8)
    within = inner[octets]
    starts = np.flatnonzero(within[1:] & ~within[:-1]) + 1
    words_until = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in encoded]))
    if not len(starts):
        return tuple(np.empty(0, np.uint64) for _ in (0, *beginnings)) + (words_until,)
    first = np.concatenate([[0], starts])
    place = np.arange(len(octets)) - np.repeat(first, np.diff(first, append=len(octets)))
    parts = np.where(within, octets, 0) * POWERS[place & 63]
    found = []
    for length in (0, *beginnings):
        sums = np.add.reduceat(np.where(place < length, parts, 0) if length else parts, starts) + np.uint64(length)
        mixed = sums * MIXER
        found.append(mixed ^ (mixed >> np.uint64(31)))
    return (*found, words_until)
