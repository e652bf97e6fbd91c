"""Text columns of Arrow batches as numpy arrays: substring and word hashes.

A batch holds all its texts in one UTF-8 buffer, so words and substrings of
thousands of texts are hashed together. Hashes are polynomial over the whole
buffer: the hash of any substring is the difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes hashed at a time; bounds the working memory, whatever the batch holds.
PIECE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking 64-bit value for each byte.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = np.ones((2, 1), np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the base and of its inverse, modulo 2**64; kept for the next call."""
    global _powers
    if _powers.shape[1] <= n:
        size = max(n + 1, PIECE + 4096)
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        steps = np.empty((2, size), np.uint64)
        steps[0], steps[1] = BASE, inverse
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers[0], _powers[1]


class PrefixHashes:
    """Hashes of all substrings of one byte array, from its prefix sums."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = powers(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * power[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def all_of_length(self, length: int) -> np.ndarray:
        """The hash of the substring of ``length`` at each start."""
        count = max(len(self.sums) - length, 0)
        return mix((self.sums[length:] - self.sums[:count]) * self.inverse[:count])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text starts (one more entry for the end); null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def is_space(data: np.ndarray) -> np.ndarray:
    """Space, and tab to carriage return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the buffer into pieces of about PIECE bytes that end after a space or a text."""
    at, size = 0, len(data)
    while at < size:
        end = min(at + PIECE, size)
        while end < size:
            border = offsets[np.searchsorted(offsets, end, "right") - 1]
            spaces = np.flatnonzero(is_space(data[max(at, end - 4096) : end]))
            cut = max(int(border), max(at, end - 4096) + int(spaces[-1]) + 1 if len(spaces) else 0)
            if cut > at:
                end = cut
                break
            end = min(end + PIECE, size)  # one word of over a piece
        yield at, end
        at = end


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word with A-Z in lower case, and the number of each text's first word (one more for the end).

    Words are runs of anything but space and tab to carriage return.
    """
    data, offsets = utf8(column)
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    for at, end in _pieces(data, offsets):
        part = data[at:end]
        part = part + np.uint8(32) * ((part >= 65) & (part <= 90))
        inside = ~is_space(part)
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | border[at + 1 : end]
        last[:-1] &= ~inside[1:] | border[at + 1 : end]
        first = np.flatnonzero(first)
        hashes.append(PrefixHashes(part).of(first, np.flatnonzero(last) + 1))
        starts.append(first + at)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)
