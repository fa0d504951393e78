"""Language identification with error-correcting output codes.

Each language has a codeword of bits, and each bit has a binary classifier over character trigrams
that tells the languages with a 1 from those with a 0. A text is read by all classifiers. Decoding
sums, for every language, the loss of each classifier against that language's bit, weighted by how
often the classifier was right on labelled texts. The smallest loss wins, so single wrong
classifiers are outvoted; a runner-up with nearly the same loss marks the text as ambiguous.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import cut_lineage, slices

UNDETERMINED = "und"
_BUCKETS = 1 << 16
_SLICE_BYTES = 4 << 20
_SHARPNESS = 4.0


@dataclass(frozen=True)
class Model:
    """``code`` has a row of +1 and -1 for each language, ``weights`` a row of trigram weights for each bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


@cache
def _letters() -> np.ndarray:
    """The lower-case form of each character; everything that is not a letter is a space."""
    chars = map(chr, range(sys.maxunicode + 1))
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0x20 for c in chars], np.uint32)


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the trigrams around each letter, the text each is from and how many each text has. Null counts as empty."""
    texts = texts.fill_null("")
    size = pc.utf8_length(texts).to_numpy() + 2
    table = _letters()
    codes = np.frombuffer("".join(" " + t + " " for t in texts.to_pylist()).encode("utf-32-le"), "<u4")
    letters = table[np.minimum(codes, len(table) - 1)]
    a, b, c = (np.append(letters, np.full(2, 0x20, np.uint32))[i:i + len(letters)] for i in range(3))
    bucket = (a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA77) + c * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    held = b != 0x20
    owner = np.repeat(np.arange(len(texts)), size)
    return bucket[held], owner[held], np.bincount(owner[held], minlength=len(texts))


def codewords(n: int) -> np.ndarray:
    """Codewords for ``n`` languages: every split of them in two for up to five, else a fixed random choice of splits."""
    if n < 2:
        return np.zeros((n, 0), np.int8)
    if n <= 5:
        return np.array([[1 if b >> i & 1 else -1 for b in range(1, 1 << (n - 1))] for i in range(n)], np.int8)
    bits = 10 * int(np.ceil(np.log2(n)))
    half = np.where(np.arange(n) < n // 2, 1, -1)
    return np.stack([np.random.default_rng(b).permutation(half) for b in range(bits)], axis=1).astype(np.int8)


def margins(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Mean trigram weight of each text for each bit, and its number of trigrams."""
    bucket, _, n = trigrams(texts)
    begin = np.cumsum(n) - n
    out = np.zeros((len(texts), len(model.weights)))
    some = n > 0
    if some.any():
        for bit, weight in enumerate(model.weights):
            out[some, bit] = np.add.reduceat(weight[bucket], begin[some], dtype=np.float64) / n[some]
    return out, n


def decode(model: Model, margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The language with the smallest weighted loss, and how far the next one is behind, from 0 to 1."""
    if len(model.languages) == 1:
        return np.zeros(len(margin), int), np.ones(len(margin))
    loss = np.stack([(np.logaddexp(0, -_SHARPNESS * margin * word) * model.trust).sum(axis=1) for word in model.code], axis=1)
    two = np.partition(loss, 1, axis=1)
    return loss.argmin(axis=1), 1 - two[:, 0] / np.maximum(two[:, 1], 1e-12)


def train(labelled: DataFrame, rows_per_language: int = 2000) -> Model:
    """Fit the classifiers on rows of ``doc_id``, ``text`` and ``lang`` (null labels and texts are ignored).

    At most ``rows_per_language`` rows of each language are used, chosen by a hash of doc_id; their ids and the number of rows
    of each language are sent to all executors. The trigram counts are summed by Spark; only one number per language and
    trigram bucket comes back.
    """
    known = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    # About twice the rows needed pass by their hash, so that a common language isn't ranked as a whole.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    share = known.groupBy("lang").agg((F.lit(2.0 * rows_per_language + 100) / F.count("*") * (1 << 40)).alias("under"))
    near = known.select("doc_id", "lang", place.alias("place")).join(F.broadcast(share), "lang").where(F.col("place") < F.col("under"))
    chosen = near.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("place", "doc_id"))).where(F.col("n") <= rows_per_language)
    sample = cut_lineage(known.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            bucket, owner, _ = trigrams(batch["text"])
            langs = batch["lang"].dictionary_encode()
            pair, n = np.unique(langs.indices.to_numpy().astype(np.int64)[owner] * _BUCKETS + bucket, return_counts=True)
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(pair // _BUCKETS)), pa.array(pair % _BUCKETS), pa.array(n)], ["lang", "bucket", "n"])

    found = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.ones((max(1, len(languages)), _BUCKETS))
    counts[np.searchsorted(languages, found["lang"]) if len(found) else [], found["bucket"].to_numpy(np.int64)] += found["n"].to_numpy(np.float64)
    share = counts / counts.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    weights = np.array([np.log(share[bits > 0].mean(axis=0) / share[bits < 0].mean(axis=0)) for bits in code.T], np.float32).reshape(-1, _BUCKETS)
    model = Model(languages, code, weights, np.ones(len(weights)))
    if not len(weights):
        return model

    def grade(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            margin, n = margins(model, batch["text"])
            right = margin[n > 0] * code[np.searchsorted(languages, batch["lang"].to_pylist())][n > 0] > 0
            yield pa.RecordBatch.from_arrays([pa.array(range(len(code.T))), pa.array(right.sum(axis=0)), pa.array([len(right)] * len(code.T))], ["bit", "n_right", "n"])

    graded = sample.mapInArrow(grade, "bit long, n_right long, n long").groupBy("bit").agg(F.sum("n_right").alias("n_right"), F.sum("n").alias("n")).toPandas().sort_values("bit")
    right = (graded["n_right"] + 1) / (graded["n"] + 2)
    return Model(languages, code, weights, np.maximum(np.log(right / (1 - right)), 0.01).to_numpy())


def predict(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The language of each text and its score."""
    if not model.languages:
        return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    margin, n = margins(model, texts)
    best, score = decode(model, margin)
    return np.where(n > 0, np.array(model.languages, object)[best], UNDETERMINED), np.where(n > 0, score, 0.0)


def identify(docs: DataFrame, model: Model, ambiguous_below: float = 0.05) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1: how far the next language is behind) and
    ``ambiguous`` (score under ``ambiguous_below``). A null text and one without letters are ``und`` with
    score 0, as is every text when the model has no language. Other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            names, score = predict(model, batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(score), pa.array((score < ambiguous_below) & (names != UNDETERMINED))],
                                             ["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, ambiguous boolean")


def keep_identified(docs: DataFrame, model: Model, ambiguous_below: float = 0.05) -> DataFrame:
    """The rows, with all their columns, whose text has a language and is not ambiguous (see :func:`identify`)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            names, score = predict(model, batch["text"])
            yield batch.filter(pa.array((names != UNDETERMINED) & (score >= ambiguous_below)))

    return docs.mapInArrow(run, docs.schema)
