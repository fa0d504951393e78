"""Words of many texts at once, as positions and 64-bit hashes in numpy arrays.

All functions work on the UTF-8 bytes of a whole Arrow batch. ``SPACES`` separates words at
white space; ``ALPHANUMERIC`` takes digits, letters and everything beyond ASCII as words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = np.ones(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All texts (or binary values) in one byte array, with the offset of each and the end. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]] if len(texts) else np.zeros(0, np.uint8)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    return data, offsets - offsets[0] if len(texts) else np.zeros(1, np.int64)


@dataclass
class Words:
    """``starts`` and ``ends`` of all words in ``data``; words of text i are ``first[i]:first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text(self, begin: int, end: int) -> bytes:
        """Words begin to end, joined by the bytes between them."""
        return self.data[self.starts[begin]:self.ends[end - 1]].tobytes() if end > begin else b""

    def left(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.starts))


def find_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = SPACES) -> Words:
    """Find the words of each text; a word never spans two texts."""
    inside = kind[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    begins[filled] = inside[filled]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends[last] = inside[last]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def spaced(words: Words) -> Words:
    """The same words with exactly one space after each, so that equal word sequences are equal bytes."""
    sizes = words.ends - words.starts
    keep = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(keep, words.starts, 1) if len(sizes) else None
    keep[words.ends] -= 1
    kept = np.cumsum(keep[:-1]).astype(bool)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1].astype(np.int64)
    data = np.full(int(sizes.sum()) + len(sizes), 0x20, np.uint8)
    gaps = np.ones(len(data), bool)
    gaps[starts + sizes] = False
    data[gaps] = words.data[kept]
    return Words(data, starts, starts + sizes, words.first)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number; past the end they are zero."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of the bytes of each word."""
    view = eight_bytes(words.data)
    at, left = words.starts, words.ends - words.starts
    out = mix(left.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    todo = np.arange(len(at))
    while len(todo):
        out[todo] = mix(out[todo] * np.uint64(0x9E3779B97F4A7C15) + (view[at] & _FIRST_BYTES[np.minimum(left, 8)]))
        more = left > 8
        todo, at, left = todo[more], at[more] + 8, left[more] - 8
    return out


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive words; entry i is the run that begins at word i."""
    join = lambda a, b: mix(a * np.uint64(0xD6E8FEB86659FD93) + b)
    out, done, run, width = None, 0, hashes, 1
    while True:
        if n & width:
            out = run if out is None else join(out[:max(0, len(run) - done)], run[done:])
            done += width
        if done == n:
            return out
        run = join(run[:max(0, len(run) - width)], run[width:])
        width *= 2
