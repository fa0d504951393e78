"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each set when more than half of the document's word shingles have
it set in their hash. Close fingerprints are found with the pigeonhole principle: when two of
them differ in at most d bits and the bits are cut into ``blocks`` blocks, at least
``blocks - d`` blocks are equal. Documents are therefore grouped by every choice of that many
blocks, and the bit distance is computed only inside a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import components, cut_lineage

BITS = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of one text: A-Z lower-cased, words split at white space, repeated shingles counted.

    A text of fewer than ``shingle`` words has one shingle, its whole word sequence. Without
    words the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    n = max(1, len(words) - shingle + 1)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[:n], ends[-n:].tolist())], "<u8")
    votes = np.zeros(BITS, np.int64)
    for i in range(0, n, 1 << 16):
        votes += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks)], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def _masks(blocks: int, distance: int) -> list[int]:
    """Masks of every choice of ``blocks - distance`` of the blocks."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - distance)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _linked(marks: np.ndarray, heads: np.ndarray, distance: int) -> np.ndarray:
    """The smallest head that each fingerprint of a group reaches over links of at most ``distance`` bits."""
    label, left = heads.copy(), np.arange(len(marks))
    while len(left):
        reached, left = [left[0]], left[1:]
        for i in reached:  # grows while it is read
            close = np.bitwise_count(marks[left] ^ marks[i]) <= distance
            reached.extend(left[close])
            left = left[~close]
        label[reached] = heads[reached].min()
    return label


def close_pairs(members: DataFrame, distance: int = 3, blocks: int = 6, group_limit: int = 4096) -> DataFrame:
    """Edges ``a``, ``b`` that connect exactly the heads whose fingerprints are linked.

    ``members`` has distinct ``fingerprint`` values and a ``head`` id for each. Inside a group the
    links are reduced to one edge per member, so a group of n close documents gives fewer than n edges.
    A group above ``group_limit`` is cut into parts of about that size, and every two parts are compared in
    a task of their own.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"]
            flat, offsets = members.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(members))]).astype(int)
            marks = flat.field("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            heads = flat.field("head").to_numpy(zero_copy_only=False)
            two = offsets[:-1][np.diff(offsets) == 2]
            two = two[np.bitwise_count(marks[two] ^ marks[two + 1]) <= distance]
            found = [(heads[two], heads[two + 1])]
            for i in np.flatnonzero(np.diff(offsets) > 2):
                own = heads[offsets[i]:offsets[i + 1]]
                label = _linked(marks[offsets[i]:offsets[i + 1]], own, distance)
                found.append((own[label != own], label[label != own]))
            a, b = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    masks = F.array(*[F.lit(_signed(m)) for m in _masks(blocks, distance)])
    keyed = members.select("fingerprint", "head", F.explode(masks).alias("mask")).withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))
    together = F.collect_list(F.struct("fingerprint", "head")).alias("members")
    large = cut_lineage(keyed.groupBy("mask", "value").count().where(F.col("count") > group_limit)
                        .select("mask", "value", F.ceil(F.col("count") / group_limit).alias("parts")))
    if large.isEmpty():
        groups = keyed.groupBy("mask", "value").agg(together)
    else:
        parts = cut_lineage(keyed.join(large, ["mask", "value"]).withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")))
                            .groupBy("mask", "value", "parts", "part").agg(together))
        other = parts.select("mask", "value", F.col("part").alias("with"), F.col("members").alias("others"))
        pairs = parts.withColumn("with", F.explode(F.sequence("part", F.col("parts") - 1))).join(other, ["mask", "value", "with"])
        groups = (keyed.join(large, ["mask", "value"], "left_anti").groupBy("mask", "value").agg(together).select("members")
                  .unionByName(pairs.select(F.when(F.col("part") == F.col("with"), F.col("members")).otherwise(F.concat("members", "others")).alias("members"))))
    return groups.where(F.size("members") > 1).select("members").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, blocks: int = 6, group_limit: int = 4096) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``distance`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the smallest doc_id
    reachable over links, itself included. Null and empty texts have fingerprint 0 and are linked like
    any other. Equal fingerprints are merged before the search, so exact copies cost nothing there.
    An empty table gives an empty result; columns other than doc_id and text are ignored.
    """
    marked = cut_lineage(fingerprints(docs, shingle))
    heads = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("head")))
    found = components(close_pairs(heads, distance, blocks, group_limit))
    classes = cut_lineage(heads.join(found, heads["head"] == found["node"], "left")
                          .select("fingerprint", F.coalesce("component", "head").alias("component_id")))
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
