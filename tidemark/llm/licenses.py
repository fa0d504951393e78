"""License mentions and license notices in documents, found by diagonal voting.

Every run of two words of a document is joined by its hash to the places where it stands in the license
texts. A hit votes for its diagonal, the difference of the two positions: the hits of one occurrence
lie on one diagonal, or on neighbouring ones where words were added or left out. Neighbouring
diagonals are merged into a span, and the span is then compared with the license text word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import slices
from tidemark.llm.words import ALPHANUMERIC, find_words, gram_hashes, text_bytes, word_hashes

_SLICE_BYTES = 4 << 20
_GRAM = 2
_FOUND = pa.list_(pa.struct([("label", pa.string()), ("exact", pa.bool_()), ("begin", pa.int64()), ("score", pa.float64())]))

#: Phrases that count only as they stand, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening words of common license notices, found in edited form too, with their labels.
NOTICES = {
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license": "agpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "this work is licensed under a creative commons attribution noderivatives 4 0 international license": "cc-by-nd",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license": "cc-by-nc-sa",
    "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 international license": "cc-by-nc-nd",
}


def word_grams(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id`` and ``grams``, the hash of each run of ``n`` lower-case alphanumeric words, in order."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            words = find_words(*text_bytes(batch["text"], lower=True), ALPHANUMERIC)
            whole = words.left() >= n
            grams = gram_hashes(word_hashes(words), n)[whole[:max(0, len(whole) - n + 1)]].view("i8")
            first = np.concatenate([[0], np.cumsum(whole)])[words.first]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(grams))], ["doc_id", "grams"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, grams array<long>")


def grams_of(texts: list[str], n: int) -> list[list[int]]:
    """The same hashes for a few texts on the driver."""
    out = []
    for text in texts:
        words = find_words(*text_bytes(pa.array([text]), lower=True), ALPHANUMERIC)
        out.append(gram_hashes(word_hashes(words), n)[:max(0, len(words.starts) - n + 1)].view("i8").tolist())
    return out


def _places(spark: SparkSession, texts: list[str]) -> DataFrame:
    rows = [(gram, i, at) for i, grams in enumerate(grams_of(texts, _GRAM)) for at, gram in enumerate(grams)]
    return spark.createDataFrame(rows, "gram long, template int, at int")


def _spans(docs: DataFrame, texts: list[str], slack: int, least: float) -> DataFrame:
    """``id`` and ``spans`` of the documents where enough neighbouring diagonals vote for a license text."""
    sizes = F.array(*[F.lit(len(t.split())) for t in texts])
    hits = (word_grams(docs, _GRAM).select("doc_id", F.posexplode("grams").alias("pos", "gram"))
            .join(F.broadcast(_places(docs.sparkSession, texts)), "gram"))  # as many rows as the license texts have words
    votes = hits.groupBy("doc_id", "template", (F.col("pos") - F.col("at")).alias("diagonal")).agg(F.count("*").alias("votes"))
    by_template = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_template) > F.when(sizes[F.col("template")] > slack * 2, slack).otherwise(0), F.lit(True))
    merged = (votes.withColumn("apart", apart).withColumn("span", F.sum(F.col("apart").cast("int")).over(by_template))
              .groupBy("doc_id", "template", "span").agg(F.sum("votes").alias("votes"), F.min("diagonal").alias("low"), F.max("diagonal").alias("high")))
    enough = F.col("votes") >= F.when(sizes[F.col("template")] > slack * 2, least * (sizes[F.col("template")] - 1)).otherwise(sizes[F.col("template")] - 1)
    return merged.where(enough).groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("template", "low", "high")).alias("spans"))


def _best(notices: list[tuple[float, int, dict]]) -> list[dict]:
    """Of notices that overlap, the one with the highest score; of equal ones the longest, as a license's text can hold another's."""
    kept: list[tuple[int, int, dict]] = []
    for _, size, found in sorted(notices, key=lambda x: (-x[0], -x[1], x[2]["begin"])):
        begin, end = found["begin"], found["begin"] + size
        if all(end <= other or begin >= stop for other, stop, _ in kept):
            kept.append((begin, end, found))
    return [found for *_, found in kept]


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, similarity: float = 0.8, slack: int = 4) -> DataFrame:
    """Find license phrases and notices in every whole text.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z lower-cased. A phrase has at
    most ``2 * slack`` words and counts where its words stand consecutively. A notice is longer and counts where at least the
    share ``similarity`` of its words is found in order; of overlapping notices the best counts. Returns per document ``doc_id``, ``n_words`` and
    ``found``, an array of ``label``, ``exact`` (a phrase), ``begin`` (its first word, from 0) and ``score``.
    Null and empty texts have no words and an empty array; an empty table gives an empty result.
    """
    texts, labels = [*phrases, *notices], [*phrases.values(), *notices.values()]
    split = [t.encode().split() for t in texts]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            words = find_words(*text_bytes(batch["text"], lower=True), ALPHANUMERIC)
            found = []
            for i, spans in enumerate(batch["spans"]):
                own, edited, lo, hi = [], [], int(words.first[i]), int(words.first[i + 1])
                for span in spans.as_py() or []:
                    k, wanted = span["template"], split[span["template"]]
                    begin, end = max(lo, lo + span["low"]), min(hi, lo + span["high"] + len(wanted))
                    there = [words.text(w, w + 1) for w in range(begin, end)]
                    score = sum(m.size for m in SequenceMatcher(None, there, wanted, False).get_matching_blocks()) / len(wanted)
                    hit = {"label": labels[k], "exact": k < len(phrases), "begin": begin - lo, "score": score}
                    if k >= len(phrases) and score >= similarity:
                        edited.append((score, len(wanted), hit))
                    elif k < len(phrases) and there == wanted:
                        own.append(hit)
                found.append(own + _best(edited))
            n = words.first[1:] - words.first[:-1]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n), pa.array(found, _FOUND)], ["doc_id", "n_words", "found"])

    spans = _spans(docs, texts, slack, similarity / 2)
    return (docs.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "spans")
            .mapInArrow(run, "doc_id long, n_words long, found array<struct<label:string,exact:boolean,begin:long,score:double>>"))
