"""Alignment of two tokenizers over the same texts.

Where a token of each ends at the same byte, the text is cut into groups, and tokens whose bytes overlap are
linked. Long texts are cut into byte ranges that Spark deals out. Each range gives a fragment: closed groups, and
the open tokens before and after them, which may belong to groups that reach into the ranges beside it. Joining
neighbouring fragments closes these groups; as the order of the joins doesn't matter, the fragments of a text
are joined in a tree.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidemark.llm.byte_pairs import PRE_TOKENS, gather, pre_tokens
from tidemark.llm.shared import slices

_SLICE_BYTES = 1 << 18
_JOINED = 8
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int, n: int>>"


@dataclass(frozen=True)
class Tokens:
    """Token ids of both tokenizers and the byte after each token."""

    a: np.ndarray
    a_end: np.ndarray
    b: np.ndarray
    b_end: np.ndarray

    def between(self, begin: int, end: float) -> Tokens:
        """The tokens that end after ``begin`` and not after ``end``."""
        i, j = np.searchsorted(self.a_end, [begin, end], "right"), np.searchsorted(self.b_end, [begin, end], "right")
        return Tokens(self.a[slice(*i)], self.a_end[slice(*i)], self.b[slice(*j)], self.b_end[slice(*j)])

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate([getattr(self, f), getattr(other, f)]) for f in ("a", "a_end", "b", "b_end")))


@dataclass(frozen=True)
class Closed:
    """Closed groups: the token ids as ``a,a|b;a|b,b``, and the pair of ids of each link in one number."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: str = ""
    links: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def __add__(self, other: Closed) -> Closed:
        if not self.n_groups or not other.n_groups:
            return self if self.n_groups else other
        return Closed(self.n_a + other.n_a, self.n_b + other.n_b, self.n_groups + other.n_groups, f"{self.groups};{other.groups}",
                      np.concatenate([self.links, other.links]))


@cache
def _decimals(count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each number below ``count`` in decimal with a comma: all bytes, where each begins and its size."""
    return _table([b"%d," % i for i in range(count)])


def _table(entries: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = np.array([len(e) for e in entries])
    return np.frombuffer(b"".join(entries), np.uint8), np.cumsum(size) - size, size


def close(tokens: Tokens) -> Closed:
    """Group and link tokens of a range that begins and ends where both tokenizers have a token's end."""
    if not len(tokens.a):
        return Closed()
    end = np.intersect1d(tokens.a_end, tokens.b_end, assume_unique=True)
    side = np.concatenate([2 * np.searchsorted(end, tokens.a_end), 2 * np.searchsorted(end, tokens.b_end) + 1])
    order = np.argsort(side, kind="stable")
    ids, side = np.concatenate([tokens.a, tokens.b])[order], side[order]
    data, begin, size = _decimals(1 << int(ids.max()).bit_length())
    text, stop = gather(data, begin[ids], size[ids]), np.cumsum(size[ids])
    last = np.append(side[1:] != side[:-1], True)
    text[stop[last] - 1] = np.where(side[last] % 2, ord(";"), ord("|"))
    # Between neighbouring ends there is one token of each side, so each such range is one link.
    at = np.union1d(tokens.a_end, tokens.b_end)
    links = tokens.a[np.searchsorted(tokens.a_end, at)] << 32 | tokens.b[np.searchsorted(tokens.b_end, at)]
    return Closed(len(tokens.a), len(tokens.b), len(end), text[:-1].tobytes().decode("ascii"), links)


@dataclass(frozen=True)
class Fragment:
    """A byte range: open tokens ``head``, ``closed`` groups, open tokens ``tail``.

    The last tokens of ``head`` end at the first place where both tokenizers have an end. With no such place, all tokens
    are in ``head`` and the rest is None.
    """

    head: Tokens
    closed: Closed | None = None
    tail: Tokens | None = None

    def __add__(self, other: Fragment) -> Fragment:
        """This range and the next one."""
        middle = fragment((self.head if self.closed is None else self.tail) + other.head)
        if self.closed is not None:  # the middle begins at a common end, so that its head is a group too
            middle = Fragment(self.head, self.closed, middle.head) if middle.closed is None else Fragment(self.head, self.closed + close(middle.head) + middle.closed, middle.tail)
        return middle if other.closed is None else Fragment(middle.head, middle.closed + other.closed, other.tail)

    def whole(self) -> Closed:
        """All groups of a complete text."""
        return close(self.head) + (self.closed or Closed())


def fragment(tokens: Tokens) -> Fragment:
    """Close the groups inside a range of tokens."""
    common = np.intersect1d(tokens.a_end, tokens.b_end, assume_unique=True)
    if not len(common):
        return Fragment(tokens)
    first, last = int(common[0]), int(common[-1])
    return Fragment(tokens.between(-1, first), close(tokens.between(first, last)), tokens.between(last, np.inf))


class Pair:
    """The two tokenizers: a byte-level vocabulary whose ids follow its merges, and a sentencepiece model that adds a space in front."""

    def __init__(self, a_file: str, b_file: str):
        with open(a_file, encoding="utf-8") as f:
            entries = json.load(f)["model"]["vocab"]
        letters = sorted({c for entry in entries for c in entry if len(entry) == 1})  # one for each byte
        own = [ord(c) for c in letters if ord(c) < 256]  # these stand for themselves, the others for the bytes left
        byte = dict(zip(letters, own + sorted(set(range(256)) - set(own))))
        ranks = {bytes(byte[c] for c in entry): i for entry, i in entries.items() if set(entry) <= set(letters)}
        self.a = tiktoken.Encoding(a_file, pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=b_file)
        spelled = {i: token for token, i in ranks.items()}
        self.a_bytes = _table([spelled.get(i, b"") for i in range(max(spelled) + 1)])
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        self.b_bytes = _table([bytes([int(p[1:-1], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces])

    def tokens(self, a_texts: list[str], b_texts: list[str]) -> Iterator[Tokens | None]:
        """Encode texts that begin with a space or are empty; None stands for texts that the tokens don't spell exactly."""
        a = map(self.a.encode_ordinary, a_texts)
        b = self.b.encode([t[1:] for t in b_texts], num_threads=1)
        for sides in zip(zip(a_texts, a), zip(b_texts, b)):
            found = []
            for (text, ids), (data, begin, size) in zip(sides, (self.a_bytes, self.b_bytes)):
                ids = np.array(ids, np.int64)
                if gather(data, begin[ids], size[ids]).tobytes() != text.encode():
                    break
                found += [ids, np.cumsum(size[ids])]
            yield Tokens(*found) if len(found) == 4 else None


@cache
def _pair(a_file: str, b_file: str) -> Pair:
    return Pair(a_file, b_file)


def _rows(doc_ids: pa.Array, found: list[Closed]) -> pa.RecordBatch:
    pairs = [np.unique(x.links, return_counts=True) for x in found]
    key, n = (np.concatenate(x) for x in zip(*pairs))
    links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (key >> 32, key & 0xFFFFFFFF, n)], ["a", "b", "n"])
    ends = np.cumsum([0, *(len(k) for k, _ in pairs)]).astype(np.int32)
    counts = [pa.array([getattr(x, name) for x in found], pa.int64()) for name in ("n_a", "n_b", "n_groups")]
    return pa.RecordBatch.from_arrays([doc_ids, *counts, pa.array([x.groups for x in found], pa.string()), pa.ListArray.from_arrays(pa.array(ends), links)],
                                      ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])


def _ranges(text: str, size: int) -> Iterator[dict]:
    """Cut a text into ranges of about ``size`` bytes, for each tokenizer at the next place where it never joins the bytes around."""
    words = pre_tokens(pa.array([text]))
    spaces = words.data == 0x20
    units = np.flatnonzero(spaces[1:] & ~spaces[:-1]) + 1  # no piece goes on with a space
    marks, data = np.arange(size, len(words.data), size), words.data.tobytes()
    a, b = (np.concatenate([[0], np.append(cuts, len(data))[np.searchsorted(cuts, marks)], [len(data)]]).tolist() for cuts in (words.starts, units))
    for part in range(len(marks) + 1):
        yield {"part": part, "a_from": a[part], "a_text": data[a[part]:a[part + 1]].decode(), "b_from": b[part], "b_text": data[b[part]:b[part + 1]].decode()}


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str, range_bytes: int = 1 << 16) -> DataFrame:
    """Align the tokens that two tokenizers give each whole text with a space in front.

    ``a_file`` is a byte-level file of the tokenizers library whose ids follow its merges, ``b_file`` a sentencepiece model. Texts of more than
    ``range_bytes`` are cut. Returns ``doc_id``; the numbers of tokens ``n_a`` and ``n_b``; ``n_groups``; ``groups``,
    the token ids as ``a,a|b;a|b,b``; and ``links``, each pair of ids whose tokens overlap with the number ``n`` of
    such places. A text that is null or empty, or that the tokens don't spell exactly, has none of them. Other
    columns are ignored; an empty table gives an empty result.
    """
    for file in (a_file, b_file):
        docs.sparkSession.sparkContext.addFile(file)
    names = [file.rsplit("/", 1)[-1] for file in (a_file, b_file)]

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(*map(SparkFiles.get, names))
        for batch in slices(batches, "text", _SLICE_BYTES):
            if batch.num_rows:
                texts = [" " + t if t else "" for t in batch["text"].to_pylist()]
                yield _rows(batch["doc_id"], [close(t) if t else Closed() for t in pair.tokens(texts, texts)])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 0):
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                for part in _ranges(" " + text, range_bytes):
                    yield pa.RecordBatch.from_pylist([{"doc_id": doc, **part}])

    def begin(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(*map(SparkFiles.get, names))
        for batch in slices(batches, "a_text", _SLICE_BYTES):
            rows, found = batch.to_pylist(), []
            for row, t in zip(rows, pair.tokens(*([r[x] for r in rows] for x in ("a_text", "b_text")))):
                found.append(pickle.dumps(t and fragment(Tokens(t.a, t.a_end + row["a_from"], t.b, t.b_end + row["b_from"]))))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], pa.array(found, pa.binary())], ["doc_id", "part", "fragment"])

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, number, group in zip(batch["doc_id"], batch["part"], batch["parts"]):
                parts = [pickle.loads(part["fragment"].as_py()) for part in group]
                whole = None if None in parts else reduce(Fragment.__add__, parts)
                yield pa.RecordBatch.from_pylist([{"doc_id": doc.as_py(), "part": number.as_py(), "fragment": pickle.dumps(whole)}])

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "fragment", _SLICE_BYTES):
            if batch.num_rows:
                parts = map(pickle.loads, batch["fragment"].to_pylist())
                yield _rows(batch["doc_id"], [part.whole() if part else Closed() for part in parts])

    is_long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))
    whole = docs.where(~is_long).select("doc_id", "text").mapInArrow(align, _ALIGNED)
    long_docs = docs.where(is_long).select("doc_id", "text")
    most = long_docs.agg(F.max(F.octet_length("text"))).first()[0]
    if most is None:
        return whole
    ranges = long_docs.mapInArrow(cut, "doc_id long, part long, a_from long, a_text string, b_from long, b_text string")
    kind, count = "doc_id long, part long, fragment binary", most // range_bytes + 1
    fragments = ranges.repartition("doc_id", "part").mapInArrow(begin, kind)
    while count > 1:
        beside = fragments.groupBy("doc_id", F.floor(F.col("part") / _JOINED).alias("next")).agg(F.sort_array(F.collect_list(F.struct("part", "fragment"))).alias("parts"))
        fragments, count = beside.select("doc_id", F.col("next").alias("part"), "parts").mapInArrow(join, kind), -(-count // _JOINED)
    return whole.unionByName(fragments.mapInArrow(finish, _ALIGNED))


def count_links(aligned: DataFrame) -> DataFrame:
    """In how many documents each pair of token ids is linked.

    ``aligned`` has ``doc_id`` and ``links`` as :func:`align_tokenizers` gives them. Returns ``a``, ``b``, ``documents``
    and ``best``, the highest ``documents`` of any pair with the same ``a``.
    """
    pairs = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count("*").alias("documents"))
    return pairs.withColumn("best", F.max("documents").over(Window.partitionBy("a")))


def score_links(aligned: DataFrame, counts: DataFrame, broadcast_rows: int = 4_000_000) -> DataFrame:
    """How well the links of each document agree with those of the whole corpus.

    Returns ``doc_id``, ``n_links``, ``n_best`` (links to a token that the other tokenizer's token is most often linked with,
    ties included) and ``count_sum`` (documents with the same pair, summed over the links) for documents with links.
    ``counts`` is sent to all executors while it has at most ``broadcast_rows`` rows, and joined by a shuffle beyond.
    """
    links = aligned.select("doc_id", F.inline("links"))
    counts = F.broadcast(counts) if counts.count() <= broadcast_rows else counts
    return links.join(counts, ["a", "b"]).groupBy("doc_id").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("documents") == F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("documents")).alias("count_sum"))
