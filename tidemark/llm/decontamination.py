"""Training documents that hold passages of benchmark items, exact or edited.

An edit of one word destroys at most three of the three-word runs of an item. An item of n words that
is found with at least the share s of its words therefore keeps at least n - 2 - 3(1 - s)n of them,
and it keeps at least one of the rarest when the same number less one of the most frequent is set
aside. Only those rare runs are joined to the documents. Each candidate passage is then aligned with
its item by the Smith-Waterman method on words, and that alignment is extended to both ends of the item,
so that words beyond edits near an end count too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.licenses import word_grams
from tidemark.llm.shared import cut_lineage, slices
from tidemark.llm.words import ALPHANUMERIC, find_words, text_bytes, word_hashes

_SLICE_BYTES = 4 << 20
_GRAM = 3
_POINT = 1 << 20
_LEAK = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("begin", pa.int64()), ("end", pa.int64())])


def align(passage: np.ndarray, item: np.ndarray, whole: bool = False) -> tuple[int, int]:
    """Smith-Waterman alignment of two word sequences: matched words and the end of the best match in ``passage``.

    With ``whole`` the alignment reaches from the first to the last word of ``item``.

    A match scores 1; a changed, added or missing word costs 1. Each cell holds its score and, below it, the
    number of matches on the way there, so that no second pass is needed.
    """
    steps = np.arange(len(passage) + 1, dtype=np.int64) * _POINT
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        new = row - _POINT
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, _POINT + 1, -_POINT))
        row = np.maximum.accumulate(new + steps) - steps
        if not whole:
            row[row < _POINT] = 0
            if row.max() > best:
                best, end = int(row.max()), int(row.argmax())
    return (int(row.max()) % _POINT, int(row.argmax())) if whole else (best % _POINT, end)


def _seeds(grams: DataFrame, items: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """The documents' runs that occur in any item, and the rare runs of each item."""
    in_items = cut_lineage(word_grams(items.select(F.col("item").alias("doc_id"), "text"), _GRAM)
                           .select(F.col("doc_id").alias("item"), F.size("grams").alias("n"), F.posexplode("grams").alias("at", "gram")))
    hits = cut_lineage(grams.select("doc_id", F.posexplode("grams").alias("pos", "gram")).join(in_items.select("gram").distinct(), "gram"))
    often = in_items.join(hits.groupBy("gram").agg(F.count("*").alias("times")), "gram")
    edits = F.floor(F.lit(1 - similarity) * (F.col("n") + _GRAM - 1) + 1e-9)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("times"), "at"))
    return hits, often.withColumn("place", place).where(F.col("place") > F.greatest(F.col("n") - _GRAM * edits - 1, F.lit(0))).select("item", "at", "gram")


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Find passages of benchmark items in documents.

    ``items`` has ``item_id`` and ``text``. Words are compared in lower case without punctuation. Returns one row for
    each document and item where at least the share ``similarity`` of the item's words is found in order:
    ``doc_id``, ``item_id``, ``score`` (that share), ``begin`` and ``end`` (word positions of the passage). Items of
    fewer than three words, null texts and empty tables give no rows. Equal items with one id count once.
    """
    items = items.select("item_id", "text").where("text is not null").distinct().withColumn("item", F.xxhash64("item_id", "text"))
    hits, seeds = _seeds(word_grams(docs, _GRAM), items, similarity)
    places = (hits.join(seeds, "gram").groupBy("doc_id", "item").agg(F.collect_set((F.col("pos") - F.col("at")).cast("long")).alias("diagonals"))
              .join(items.select("item", "item_id", F.col("text").alias("wording")), "item")
              .groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("item_id", "wording", "diagonals")).alias("places")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            words = find_words(*text_bytes(batch["text"], lower=True), ALPHANUMERIC)
            hashes, rows = word_hashes(words), []
            for i, places in enumerate(batch["places"]):
                own = hashes[words.first[i]:words.first[i + 1]]
                for place in places.as_py():
                    item = word_hashes(find_words(*text_bytes(pa.array([place["wording"]]), lower=True), ALPHANUMERIC))
                    slack = int((1 - similarity) * len(item)) + 1
                    best, reach = (0, 0, 0), -1
                    for diagonal in sorted(place["diagonals"]):
                        if diagonal <= reach:  # the passage aligned last covers this one
                            continue
                        begin, reach = max(0, diagonal - slack), diagonal + slack
                        passage = own[begin:reach + len(item) + slack]
                        matched, end = align(passage, item)
                        if matched < len(item):
                            matched, end = max((matched, end), align(passage, item, whole=True))
                        best = max(best, (matched, begin + end - len(item), begin + end))
                    if best[0] >= similarity * len(item):
                        rows.append((batch["doc_id"][i].as_py(), place["item_id"], best[0] / len(item), max(0, best[1]), best[2]))
            yield pa.RecordBatch.from_pylist([dict(zip(_LEAK.names, r)) for r in rows], _LEAK)

    return (docs.select("doc_id", "text").join(places, F.col("doc_id") == F.col("id")).select("doc_id", "text", "places")
            .mapInArrow(run, "doc_id long, item_id long, score double, begin long, end long"))
