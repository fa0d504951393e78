"""Token ids as Arrow stream files of equal-length sequences.

Documents are put in doc_id order, each followed by an end id, and the ids are cut into sequences of
one length. A file holds record batches with a fixed number of sequences as fixed-size lists: the
ids, a mask of the places that are filled and a mask of the places where a document ends. Every value
has a fixed place, so a memory-mapped file gives any sequence without copying or parsing. A second
small file names the documents of each shard. Only the last sequence of a shard is padded.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import cut_lineage, slices
from tidemark.llm.words import text_bytes

_SLICE_BYTES = 4 << 20
_BATCH_ROWS = 256
_MOST_KNOWN = 400_000
_AT_ONCE = 5_000
#: Tokenizers that split texts like this treat a word alike wherever it stands.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class Encoder:
    """Encodes many texts with a tokenizers file, each distinct word once where the file's rules allow it."""

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        with open(file, encoding="utf-8") as f:
            rules = json.load(f)
        first = ((rules.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
        lower = any(x.get("type") == "Lowercase" for x in (rules.get("normalizer") or {}).get("normalizers", []))
        self.by_word = lower and first.get("pattern") == {"Regex": _WORD_PATTERN} and first.get("behavior") == "Removed" and bool(first.get("invert"))
        self.added = [x["content"] for x in rules.get("added_tokens", [])]
        self.known: dict[str, bytes] = {}  # small objects: an entry takes about 200 bytes
        kind = np.full(256, 3, np.uint8)  # of each byte: 0 white space, 1 letter, 2 digit, 3 other, 4 beyond ASCII
        kind[[0x20, *range(0x09, 0x0E)]], kind[97:123], kind[48:58], kind[128:] = 0, 1, 2, 4
        self.kind = kind

    def ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        parts = (texts[at:at + _AT_ONCE] for at in range(0, len(texts), _AT_ONCE))  # the library's results are many times larger than the ids
        return (np.array(x.ids, np.uint32) for part in parts for x in self.tokenizer.encode_batch_fast(part, add_special_tokens=False))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has. Null counts as empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        whole = np.full(len(texts), not self.by_word)
        for content in self.added:  # these are found before a text is split, so such texts are encoded whole
            whole |= pc.match_substring(texts, content).to_numpy(zero_copy_only=False)
        data, offsets = text_bytes(pc.if_else(pa.array(whole), pa.scalar("", pa.large_string()), texts), lower=True)
        kind = self.kind[data]
        cut = np.ones(len(data), bool)
        cut[1:] = (kind[1:] != kind[:-1]) & (kind[1:] != 4) & (kind[:-1] != 4) & (data[:-1] != ord("'"))
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        begin = np.flatnonzero(cut)
        words = pa.Array.from_buffers(pa.large_string(), len(begin), [None, pa.py_buffer(np.append(begin, len(data)).astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
        if len(self.known) > _MOST_KNOWN:
            self.known.clear()
        distinct = words.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.known]
        self.known.update(zip(new, (ids.tobytes() for ids in self.ids(new))))
        pieces = [self.known[w] for w in distinct]
        flat, counts = _gather(pieces, words.indices.to_numpy())
        sums = np.concatenate([[0], np.cumsum(counts)])
        sizes = np.diff(sums[np.searchsorted(begin, offsets)])
        if whole.any():
            at = np.concatenate([[0], np.cumsum(sizes)])
            parts = [flat[a:b] for a, b in zip(at, at[1:])]
            for i, ids in zip(np.flatnonzero(whole), self.ids([texts[int(i)].as_py() for i in np.flatnonzero(whole)])):
                parts[i] = ids
            flat, sizes = np.concatenate(parts), np.array([len(p) for p in parts], np.int64)
        return flat, sizes


def _gather(pieces: list[bytes], order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids in ``pieces`` put one after the other in ``order``, and how many each has."""
    if not len(order):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    size = np.array([len(p) // 4 for p in pieces], np.int64)
    start, counts = np.cumsum(size) - size, size[order]
    shift = np.repeat(start[order] - (np.cumsum(counts) - counts), counts)
    return np.frombuffer(b"".join(pieces), np.uint32)[shift + np.arange(len(shift))], counts


@cache
def _encoder(file: str) -> Encoder:
    return Encoder(file)


def _schema(length: int, width: pa.DataType) -> pa.Schema:
    return pa.schema([("input_ids", pa.list_(width, length)), ("filled", pa.list_(pa.bool_(), length)), ("document_end", pa.list_(pa.bool_(), length))])


class _Shard:
    """Writes one shard under a name of its own and gives it its final name at the end, so a retried task replaces it whole."""

    def __init__(self, folder: str, number: int, length: int, width: pa.DataType):
        self.fs, self.folder = FileSystem.from_uri(folder)
        self.fs.create_dir(self.folder)
        self.number, self.attempt, self.schema, self.length = number, uuid.uuid4().hex, _schema(length, width), length
        self.ids, self.ends, self.n_tokens, self.n_docs = [], [], 0, 0
        self.held = 0
        self.sequences = self.open("ids", self.schema)
        self.names = self.open("docs", pa.schema([("doc_id", pa.int64())]))

    def open(self, kind: str, schema: pa.Schema) -> tuple:
        sink = self.fs.open_output_stream(f"{self.folder}/.{kind}-{self.number:06d}-{self.attempt}")
        return sink, pa.ipc.new_stream(sink, schema)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        ends = np.zeros(len(ids), bool)
        ends[np.cumsum(sizes) - 1] = True
        self.names[1].write_batch(pa.record_batch([doc_ids.cast(pa.int64())], ["doc_id"]))
        self.ids.append(ids)
        self.ends.append(ends)
        self.n_tokens, self.n_docs, self.held = self.n_tokens + len(ids), self.n_docs + len(sizes), self.held + len(ids)
        self.flush(self.held // (self.length * _BATCH_ROWS) * self.length * _BATCH_ROWS)

    def flush(self, n: int) -> None:
        if n:
            ids, ends = np.concatenate(self.ids), np.concatenate(self.ends)
            for at in range(0, n, self.length * _BATCH_ROWS):
                part, last = ids[at:at + self.length * _BATCH_ROWS], ends[at:at + self.length * _BATCH_ROWS]
                room = -len(part) % self.length
                columns = np.pad(part, (0, room)), np.arange(len(part) + room) < len(part), np.pad(last, (0, room))
                self.sequences[1].write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(c, f.type.value_type), self.length)
                                                               for c, f in zip(columns, self.schema)], schema=self.schema))
            self.ids, self.ends, self.held = [ids[n:]], [ends[n:]], max(0, self.held - n)

    def close(self) -> dict:
        self.flush(self.held)
        for kind, (sink, writer) in (("ids", self.sequences), ("docs", self.names)):
            writer.close()
            sink.close()
            self.fs.move(f"{self.folder}/.{kind}-{self.number:06d}-{self.attempt}", f"{self.folder}/{kind}-{self.number:06d}.arrows")
        return {"shard": self.number, "n_documents": self.n_docs, "n_tokens": self.n_tokens}


def write_token_sequences(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2, length: int = 2048) -> DataFrame:
    """Encode every text, without added special tokens, and write the ids to ``folder``.

    ``folder`` is a path or URI that all executors reach. Null and empty texts hold the end id alone; rows
    that share a doc_id are all written. Returns the written shards: ``shard``, ``n_documents`` and
    ``n_tokens``, with shard numbers ascending in doc_id order. An empty table writes no document.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rsplit("/", 1)[-1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(SparkFiles.get(name)), None
        width = pa.uint16() if max(encoder.tokenizer.get_vocab_size(), end_id) < 1 << 16 else pa.uint32()
        for batch in slices(batches, "text", _SLICE_BYTES):
            if batch.num_rows:
                shard = shard or _Shard(folder, TaskContext.get().partitionId(), length, width)
                ids, sizes = encoder.encode(batch["text"])
                out = np.full(len(ids) + len(sizes), end_id, np.uint32)
                kept = np.ones(len(out), bool)
                kept[np.cumsum(sizes + 1) - 1] = False
                out[kept] = ids
                shard.add(batch["doc_id"], out, sizes + 1)
        if shard:
            yield pa.RecordBatch.from_pylist([shard.close()])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return cut_lineage(ordered.mapInArrow(run, "shard long, n_documents long, n_tokens long"))


def open_sequences(folder: str, shard: int) -> pa.RecordBatchStreamReader:
    """Read one shard's sequences; on a local file system the file is mapped and its values are not copied."""
    fs, path = FileSystem.from_uri(folder)
    path = f"{path}/ids-{shard:06d}.arrows"
    return pa.ipc.open_stream(pa.memory_map(path) if fs.type_name == "local" else fs.open_input_stream(path))


def sequence(folder: str, shard: int, number: int) -> dict[str, np.ndarray]:
    """One sequence of a shard, counted from 0: ``input_ids``, ``filled`` and ``document_end``.

    All full batches of a file have the same size, so the sequence's place follows from that of the first two, and only its own
    bytes are read. On a local file system nothing is copied but the masks.
    """
    fs, path = FileSystem.from_uri(folder)
    path = f"{path}/ids-{shard:06d}.arrows"
    with (pa.memory_map(path) if fs.type_name == "local" else fs.open_input_file(path)) as file:
        schema = pa.ipc.read_schema(file)
        begin, batch = file.tell(), number // _BATCH_ROWS
        if batch:
            pa.ipc.read_message(file)
            file.seek(begin + batch * (file.tell() - begin))
        rows = pa.ipc.read_record_batch(pa.ipc.read_message(file), schema)
    return {name: rows[name][number % _BATCH_ROWS].values.to_numpy(zero_copy_only=False) for name in schema.names}


def documents(folder: str, shard: int) -> Iterator[tuple[int, np.ndarray]]:
    """The documents of a shard in order: doc_id and all its ids with the end id."""
    fs, path = FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{path}/docs-{shard:06d}.arrows") as f:
        names = iter(pa.ipc.open_stream(f).read_all()["doc_id"].to_pylist())
    held: list[np.ndarray] = []
    for batch in open_sequences(folder, shard):
        ids, filled, ends = (batch[c].flatten() for c in ("input_ids", "filled", "document_end"))
        ids, at = ids.to_numpy()[:filled.true_count], 0
        for end in np.flatnonzero(ends.to_numpy(zero_copy_only=False)).tolist():
            yield next(names), np.concatenate([*held, ids[at:end + 1]])
            held, at = [], end + 1
        held.append(ids[at:])


def read_token_digests(shards: DataFrame, folder: str) -> DataFrame:
    """Read written shards back and describe each document.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with the end id) and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, start in zip(batch["shard"].to_pylist(), batch["start"].to_pylist()):
                rows = [(doc, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for doc, ids in documents(folder, shard)]
                doc, n, crc = (np.array(x, np.int64) for x in zip(*rows))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc, start + np.cumsum(n) - n, n, crc)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))  # one row per file
    tasks = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return starts.repartition(tasks, "shard").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
