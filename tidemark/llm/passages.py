"""Removal of word passages that already occur earlier in the corpus.

A window is ``window`` consecutive words of one document. It is a repeat when the same word
sequence starts earlier, in a document with a smaller id or before it in the same document. Every
word covered by a repeat is removed.

Windows are dealt to buckets by their minimiser, the smallest hash among the short word runs
inside the window, so equal windows always meet. Neighbouring windows mostly share their
minimiser and travel as one packed string. Each map task first removes the repeats it can see
itself, so a passage that many documents share is sent once per task, not once per document.
Within a bucket, sorting the windows puts equal ones side by side; candidates are compared byte
by byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import slices
from tidemark.llm.words import Words, eight_bytes, find_words, gram_hashes, spaced, text_bytes, word_hashes

_SLICE_BYTES = 8 << 20
_MINIMISER_WORDS = 4
_FOUND, _PACKED = 0, 1
_CODEC = "zstd"


def _same_bytes(words: Words, a: np.ndarray, b: np.ndarray, window: int) -> np.ndarray:
    """Whether the windows that start at words ``a`` and ``b`` are equal; separators must be single spaces."""
    view = eight_bytes(words.data)
    i, j = words.starts[a], words.starts[b]
    left = words.ends[a + window - 1] - i
    same = left == words.ends[b + window - 1] - j
    todo = np.flatnonzero(same)
    i, j, left = i[todo], j[todo], left[todo]
    while len(todo):
        unused = (np.uint64(8) * (8 - np.minimum(left, 8)).astype(np.uint64))
        equal = (view[i] ^ view[j]) << unused == 0
        same[todo[~equal]] = False
        more = equal & (left > 8)
        todo, i, j, left = todo[more], i[more] + 8, j[more] + 8, left[more] - 8
    return same


def _repeats(words: Words, at: np.ndarray, hashes: np.ndarray, window: int) -> np.ndarray:
    """For windows at the ascending word positions ``at``: whether an equal one comes before it."""
    order = np.argsort(hashes, kind="stable")
    fresh = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])[:len(order)]
    first = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
    again = np.flatnonzero(~fresh)
    out = np.zeros(len(at), bool)
    equal = _same_bytes(words, at[first[again]], at[order[again]], window)
    out[order[again[equal]]] = True
    if not equal.all():  # different windows with one hash: settle these by their text
        for h in np.unique(hashes[order[again[~equal]]]):
            seen: set[bytes] = set()
            for k in np.flatnonzero(hashes == h):
                text = words.text(at[k], at[k] + window)
                out[k] = text in seen
                seen.add(text)
    return out


def _runs(at: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of consecutive positions with equal values in ``same``."""
    if not len(at):
        return np.zeros(0, int), np.zeros(0, int)
    cut = at[1:] != at[:-1] + 1
    for x in same:
        cut |= x[1:] != x[:-1]
    begin = np.concatenate([[0], np.flatnonzero(cut) + 1])
    return begin, np.diff(np.append(begin, len(at)))


def _pack(doc: np.ndarray, start: np.ndarray, n: np.ndarray, texts: list) -> tuple[bytes, int]:
    sizes = np.array([len(t) for t in texts], np.int64) if texts else np.zeros(len(doc), np.int64)
    raw = np.array([len(doc)], np.int64).tobytes() + b"".join([*(x.astype(np.int64).tobytes() for x in (doc, start, n, sizes)), *texts])
    return pa.compress(raw, codec=_CODEC, asbytes=True), len(raw)


def _unpack(packed: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(pa.decompress(packed, decompressed_size=size, codec=_CODEC), np.uint8)
    n = int(raw[:8].view(np.int64)[0])
    return raw[8:8 + 32 * n].view(np.int64).reshape(4, n), raw[8 + 32 * n:]


def _deal(window: int, buckets: int):
    """Turn documents into packed windows for each bucket, and the repeats that the batch itself shows."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            batch = batch.take(pc.array_sort_indices(batch["doc_id"]))
            ids = batch["doc_id"].to_numpy()
            words = spaced(find_words(*text_bytes(batch["text"])))
            hashes = word_hashes(words)
            at = np.flatnonzero(words.left() >= window)
            if not len(at):
                continue
            again = _repeats(words, at, gram_hashes(hashes, window)[at], window)
            owner = np.repeat(np.arange(len(ids)), np.diff(words.first))
            least, width, reach = gram_hashes(hashes, min(_MINIMISER_WORDS, window)), 1, max(1, window - _MINIMISER_WORDS + 1)
            while width < reach:
                step = min(width, reach - width)
                least = np.minimum(least[:-step], least[step:])
                width += step
            rows = []
            old = at[again]
            begin, n = _runs(old, owner[old])
            if len(begin):
                doc = owner[old[begin]]
                rows.append((int(ids[doc[0]] % buckets), _FOUND, *_pack(ids[doc], old[begin] - words.first[doc], n, [])))
            new = at[~again]
            begin, n = _runs(new, owner[new], least[new])
            bucket = (least[new[begin]] % np.uint64(buckets)).astype(int)
            order = np.argsort(bucket, kind="stable")
            view = memoryview(words.data)
            for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                begins = new[begin[part]]
                doc = owner[begins]
                texts = [view[a:b] for a, b in zip(words.starts[begins].tolist(), words.ends[begins + n[part] + window - 2].tolist())]
                rows.append((int(bucket[part[0]]), _PACKED, *_pack(ids[doc], begins - words.first[doc], n[part], texts)))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.int64()))],
                                             ["bucket", "kind", "packed", "size"])

    return run


def _settle(window: int):
    """Find the repeats among all windows of one bucket."""

    def run(table: pa.Table) -> pa.Table:
        found, runs, texts = [], [], []
        for kind, packed, size in zip(*(table[c].to_pylist() for c in ("kind", "packed", "size"))):
            columns, text = _unpack(packed, size)
            if kind == _FOUND:
                found.append(columns[:3])
            else:
                runs.append(columns)
                texts.append(text)
        if runs:
            doc, start, _, size = np.concatenate(runs, axis=1)
            order = np.lexsort((start, doc))
            data, begins = np.concatenate(texts), np.concatenate([[0], np.cumsum(size)])
            view = memoryview(data)
            data = np.frombuffer(b"".join([view[begins[i]:begins[i + 1]] for i in order.tolist()]), np.uint8)
            words = find_words(data, np.concatenate([[0], np.cumsum(size[order])]))
            at = np.flatnonzero(words.left() >= window)
            owner = np.repeat(np.arange(len(order)), np.diff(words.first))
            old = at[_repeats(words, at, gram_hashes(word_hashes(words), window)[at], window)]
            begin, n = _runs(old, owner[old])
            own = owner[old[begin]]
            found.append(np.stack([doc[order][own], start[order][own] + old[begin] - words.first[own], n]))
        doc, start, n = np.concatenate(found, axis=1)
        return pa.table({"doc_id": doc, "begin": start, "end": start + n + window - 1})

    return run


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", _SLICE_BYTES):
        words = spaced(find_words(*text_bytes(batch["text"])))
        texts, removed = [], []
        for i, spans in enumerate(batch["spans"]):
            lo, hi = int(words.first[i]), int(words.first[i + 1])
            if not spans.is_valid:
                texts.append(words.text(lo, hi))
                removed.append(0)
                continue
            steps = np.zeros(hi - lo + 1, np.int64)
            np.add.at(steps, spans.values.field("begin").to_numpy(), 1)
            np.add.at(steps, spans.values.field("end").to_numpy(), -1)
            kept = np.flatnonzero(np.cumsum(steps[:-1]) == 0)
            begin, n = _runs(kept)
            texts.append(b" ".join(words.text(lo + a, lo + a + k) for a, k in zip(kept[begin].tolist(), n.tolist())))
            removed.append(hi - lo - len(kept))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(np.diff(words.first)),
                                          pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, window: int = 20, buckets: int | None = None) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that occurs earlier in the corpus.

    Returns ``doc_id``, ``text`` (the words kept, joined by one space), ``n_words`` and ``n_removed``.
    Words are maximal runs without ASCII white space, compared unchanged. Null and empty texts have no
    words and give an empty text; a text shorter than a window is kept. Of repeated windows the
    first by (doc_id, position) stays. An empty table gives an empty result.

    ``buckets`` sets how many groups the windows are sorted in, by default four for each shuffle
    partition; a bucket has to fit in one Python worker.
    """
    buckets = buckets or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text")
    packed = docs.mapInArrow(_deal(window, buckets), "bucket int, kind int, packed binary, size long")
    repeats = packed.groupBy("bucket").applyInArrow(_settle(window), "doc_id long, begin long, end long")
    spans = repeats.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return (docs.join(spans, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "spans")
            .mapInArrow(_remove, "doc_id long, text string, n_words long, n_removed long"))
