"""Byte-level byte-pair encoding by merge ranks, and decoding.

A text is split into pre-tokens, and most of these are tokens themselves. A minimal perfect hash over the
vocabulary finds them, for all distinct pre-tokens of many texts at once. The others are merged from single
bytes: a heap holds the neighbouring parts that may merge, the lowest rank first, and the parts are linked, so
a pre-token of n bytes takes n log n steps.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import cache, cached_property
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from tidemark.llm.shared import slices
from tidemark.llm.words import Words, mix, text_bytes, word_hashes

_SLICE_BYTES = 2 << 20
_MOST_KNOWN_BYTES = 64 << 20
#: How texts are split for byte-level vocabularies: runs of one kind with the space before them, endings after an apostrophe.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


@cache
def _kinds() -> np.ndarray:
    """White space, letter, number or other, for every character, by the Unicode version of the tiktoken library."""
    chars = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    kinds = np.full(0x110000, _OTHER, np.uint8)
    for kind, pattern in ((_SPACE, r"\s"), (_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}")):
        matches = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        kinds[np.frombuffer(bytes(matches.encode_ordinary(chars)).decode().encode("utf-32-le"), "<u4")] = kind
    return kinds


def pre_tokens(texts: pa.Array) -> Words:
    """Split texts at the matches of ``PRE_TOKENS``. Null counts as empty."""
    data, offsets = text_bytes(texts)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    at = np.concatenate([[0], np.cumsum(1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000))]).astype(np.int64)
    opens = np.zeros(len(codes) + 3, bool)  # where a text begins; places past the end begin one too
    opens[np.searchsorted(at, offsets)] = True
    opens[len(codes):] = True
    kind = np.append(_kinds()[codes], np.full(3, _SPACE, np.uint8))
    code = np.append(codes, np.zeros(3, np.uint32))
    starts = opens.copy()
    starts[1:] |= kind[1:] != kind[:-1]
    last = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~opens[1:])  # white space before something else
    starts[last] = True
    starts[last[code[last] == 0x20] + 1] = False
    marks = np.flatnonzero(starts[:-3] & (codes == ord("'")))
    marks = marks[~opens[marks + 1]]
    one = np.isin(code[marks + 1], [ord(c) for c in "stmd"])
    two = np.zeros(len(marks), bool)
    for a, b in ("re", "ve", "ll"):
        two |= (code[marks + 1] == ord(a)) & (code[marks + 2] == ord(b)) & ~opens[marks + 2]
    starts[marks[one | two] + 1] = False
    starts[np.concatenate([marks[one] + 2, marks[two] + 3])] = True
    begin = at[np.flatnonzero(starts[:len(codes)])]
    return Words(data, begin, np.append(begin[1:], len(data))[:len(begin)], np.searchsorted(begin, offsets))


def gather(data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs of ``size`` values of ``data`` from each ``begin``, one after the other."""
    shift = np.repeat(begin - (np.cumsum(size) - size), size)
    return data[shift + np.arange(len(shift))]


def distinct(words: Words) -> tuple[pa.Array, np.ndarray]:
    """The different words, as binary, and the number of each word among them. Words must touch each other."""
    ends = np.append(words.starts, len(words.data)).astype(np.int64)
    found = pa.Array.from_buffers(pa.large_binary(), len(words.starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(words.data))]).dictionary_encode()
    return found.dictionary, found.indices.to_numpy()


def _hashes(keys: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(keys)
    return word_hashes(Words(data, offsets[:-1], offsets[1:], np.zeros(0, np.int64)))


class PerfectHash:
    """Gives each of n different 64-bit keys a number of its own from 0 to n - 1.

    Each level is a row of bits, twice as many as keys. Keys that fall on a bit alone set it and are done; the
    others go on to the next level. A key's number is the count of set bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, self.before = [], [0]
        while len(keys):
            place = self._place(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(place, minlength=2 * len(keys)) == 1
            self.levels.append((alone, np.cumsum(alone, dtype=np.int32)))
            self.before.append(self.before[-1] + int(alone.sum()))
            keys = keys[~alone[place]]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. Other keys get any number or, if no level has them, -1."""
        out, todo = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (alone, count) in enumerate(self.levels):
            place = self._place(keys[todo], level, len(alone))
            held = alone[place]
            out[todo[held]] = self.before[level] + count[place[held]] - 1
            todo = todo[~held]
        return out


class Vocabulary:
    """Tokens and their ranks, which are their ids. Every single byte must be a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens, self.ids = pa.array(list(ranks), pa.large_binary()), np.array(list(ranks.values()), np.int64)
        keys, first = np.unique(_hashes(self.tokens), return_index=True)
        self.table = PerfectHash(keys)
        self.token_at = np.zeros(len(keys), np.int64)
        self.token_at[self.table.numbers(keys)] = first

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return dict(zip(self.tokens.to_pylist(), self.ids.tolist()))

    @cached_property
    def _spelling(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = text_bytes(self.tokens)
        begin, size = np.zeros(self.ids.max() + 1, np.int64), np.zeros(self.ids.max() + 1, np.int64)
        begin[self.ids], size[self.ids] = offsets[:-1], np.diff(offsets)
        return data, begin, size

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("ranks", "_spelling")}

    def find(self, words: pa.Array) -> np.ndarray:
        """The id of each word that is a token, else -1."""
        number = self.table.numbers(_hashes(words))
        token = self.token_at[np.maximum(number, 0)]
        same = pc.equal(self.tokens.take(pa.array(token)), words).to_numpy(zero_copy_only=False) & (number >= 0)
        return np.where(same, self.ids[token], -1)

    def merge(self, word: bytes) -> list[int]:
        """Merge neighbouring parts of a word, always the pair with the lowest rank and of these the first."""
        ranks, n = self.ranks, len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))  # where the next part and the last one begin
        rank = [ranks.get(word[i:i + 2], -1) for i in range(n - 1)] + [-1]  # of each part together with the next
        heap = [r * n + i for i, r in enumerate(rank) if r >= 0]
        heapify(heap)
        while heap:
            r, i = divmod(heappop(heap), n)
            if rank[i] != r:
                continue  # one of the two parts has merged with another
            rank[after[i]], to = -1, after[after[i]]
            after[i] = to
            if to < n:
                before[to] = i
                rank[i] = r = ranks.get(word[i:after[to]], -1)
                if r >= 0:
                    heappush(heap, r * n + i)
            else:
                rank[i] = -1
            if i:
                last = before[i]
                rank[last] = r = ranks.get(word[last:to], -1)
                if r >= 0:
                    heappush(heap, r * n + last)
        out, i = [], 0
        while i < n:
            out.append(ranks[word[i:after[i]]])
            i = after[i]
        return out

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in one array, and how many each has."""
        data, begin, size = self._spelling
        return gather(data, begin[ids], size[ids]), size[ids]


def read_vocabulary(file: str) -> Vocabulary:
    """Read a rank file: lines of a token in base64 and its rank."""
    with open(file, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))})


class Encoder:
    """Encodes many texts, keeping the merged words for the next ones up to a size limit."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.known, self.held = vocabulary, {}, 0

    def _merged(self, word: bytes) -> list[int]:
        ids = self.known.get(word)
        if ids is None:
            ids = self.vocabulary.merge(word)
            if self.held > _MOST_KNOWN_BYTES:
                self.known, self.held = {}, 0
            self.known[word], self.held = ids, self.held + len(word) + 40 * len(ids) + 200
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        parts = pre_tokens(texts)
        words, order = distinct(parts)
        whole = self.vocabulary.find(words)
        misses = np.flatnonzero(whole < 0)
        merged = [self._merged(word) for word in words.take(pa.array(misses)).to_pylist()]
        size = np.ones(len(words), np.int64)
        size[misses] = [len(ids) for ids in merged]
        begin = np.arange(len(words))
        begin[misses] = len(words) + np.cumsum(size[misses]) - size[misses]
        counts = size[order]
        ids = gather(np.concatenate([np.maximum(whole, 0), np.fromiter(chain.from_iterable(merged), np.int64)]).astype(np.uint32), begin[order], counts)
        return ids, np.diff(np.concatenate([[0], np.cumsum(counts)])[parts.first])


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """``data`` cut into values of ``sizes`` bytes."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode every whole text, treating strings that look like special tokens as plain text.

    Returns ``doc_id`` and ``ids``, the token ids as little-endian unsigned 32-bit integers. Null and empty texts
    have no ids. Rows that share a doc_id are encoded each; other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in slices(batches, "text", _SLICE_BYTES):
            ids, counts = encoder.encode(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], _binary(ids.astype("<u4").view(np.uint8), 4 * counts)], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``bytes``, the decoded bytes, to rows of ``doc_id`` and ``ids``. No ids, or null, give no bytes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids", _SLICE_BYTES):
            data, offsets = text_bytes(batch["ids"])
            spelled, sizes = vocabulary.spell(np.frombuffer(data.tobytes(), "<u4"))
            before = np.concatenate([[0], np.cumsum(sizes)])[offsets // 4]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], _binary(spelled, np.diff(before))], ["doc_id", "ids", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, bytes binary")
