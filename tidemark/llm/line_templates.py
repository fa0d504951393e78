"""Removal of lines that follow a template many documents share, such as menus, notices and footers.

Lines are sorted into a tree of fixed depth by their number of words and their first words. Within a
leaf, a word that a good part of the lines have at its position is part of a template; any other word, and
any word with a digit, is a variable field. Lines with the same fixed words follow one template, and a line that
recurs unchanged is a template of its own. People also repeat short sentences, so the fewer fixed words a
template has, the more documents it takes, in proportion to the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import cut_lineage

_SPACE = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"
_DIGIT = "[0-9]"
_SPOKEN_WORDS = 4  # sentences up to this length are often repeated by chance; each further word makes that ten times rarer


def _leaf(depth: int) -> Column:
    """Hash of the word count and the first words; a word with a digit counts as a variable field."""
    first = F.transform(F.slice("words", 1, depth), lambda w: F.when(w.rlike(_DIGIT), "").otherwise(w))
    return F.xxhash64(F.size("words"), first)


def _lines(docs: DataFrame, depth: int) -> DataFrame:
    """One row for each line that is not blank."""
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(F.col("line").rlike(_WORD)).withColumn("words", F.split(F.trim("line"), _SPACE))
            .select("doc_id", "line_no", "line", "words", _leaf(depth).alias("leaf")))


def recurring_lines(docs: DataFrame, min_documents: int = 3, depth: int = 3, fixed_share: float = 0.5, min_words: int = 3,
                    word_share: float = 0.25, common_share: float = 0.02) -> DataFrame:
    """``doc_id`` and ``line_no`` (from 0) of the lines whose template recurs across documents.

    A word is fixed when at least ``word_share`` of the lines of its leaf have it at its position, and
    ``min_documents`` lines or more. At least ``fixed_share`` of a template's words are fixed, and a third of those without a
    digit after the first ``depth``: all lines of a leaf share the first ones, so a common opening alone makes no template.
    A template of up to four fixed words recurs when ``common_share`` of all documents have it, one of five words
    at a tenth of that, and so on, but never in fewer than ``min_documents``. Documents are counted, so a line that one
    document repeats does not recur. Lines of fewer than ``min_words`` words recur only with all their words.
    """
    common = docs.count() * common_share
    needed = lambda fixed: F.greatest(F.lit(float(min_documents)), common * F.pow(F.lit(10.0), -F.greatest(F.lit(0), fixed - _SPOKEN_WORDS)))
    lines = _lines(docs, depth)
    leaves = cut_lineage(lines.groupBy("leaf", "doc_id").count().groupBy("leaf").agg(F.count("*").alias("documents"), F.sum("count").alias("lines"))
                         .where(F.col("documents") >= min_documents).select("leaf", "lines"))
    shared = cut_lineage(lines.select("leaf", "doc_id", "line_no", "line", F.xxhash64("words").alias("key")).join(leaves, "leaf", "left_semi"))
    # Equal lines are parsed once, with the number of times they occur.
    parsed = shared.groupBy("leaf", "key").agg(F.min("line").alias("line"), F.count("*").alias("times"))
    split = F.split(F.trim("line"), _SPACE)
    short = F.size(split) < min_words  # taken as one fixed word
    words = parsed.select("leaf", "key", "times", short.alias("short"), F.posexplode(F.when(short, F.array(F.array_join(split, " "))).otherwise(split)).alias("at", "word")).select(
        "leaf", "key", "times", F.when(F.col("short") | ~F.col("word").rlike(_DIGIT), F.xxhash64("at", "word")).alias("word"), (F.col("at") >= depth).alias("late"))
    words = cut_lineage(words)
    fixed = (words.where("word is not null").groupBy("leaf", "word").agg(F.sum("times").alias("n")).where(F.col("n") >= min_documents)
             .join(leaves, "leaf").where(F.col("n") >= F.col("lines") * word_share).select("leaf", "word", F.lit(1).alias("fixed")))
    general = (F.col("n_fixed") >= F.greatest(F.lit(1), F.col("n") * fixed_share)) & (F.col("late_fixed") * 3 >= F.col("n_late"))
    unchanged = (F.col("times") >= needed(F.col("n"))) & ~(general & (F.col("n_fixed") == F.col("n")))
    template = lambda name, n: F.struct(F.col(name).alias("template"), needed(F.col(n)).alias("needed"))
    templates = cut_lineage(words.join(fixed, ["leaf", "word"], "left").groupBy("leaf", "key")
                 .agg(F.bit_xor(F.when(F.col("fixed") == 1, F.col("word"))).alias("fields"), F.count("fixed").alias("n_fixed"), F.count("*").alias("n"), F.max("times").alias("times"),
                      F.count_if(F.col("late") & F.col("word").isNotNull()).alias("n_late"), F.count_if(F.col("late") & (F.col("fixed") == 1)).alias("late_fixed"))
                 .select("leaf", "key", F.explode(F.array_compact(F.array(F.when(general, template("fields", "n_fixed")), F.when(unchanged, template("key", "n"))))).alias("t"))
                 .select("leaf", "key", "t.*"))
    placed = cut_lineage(shared.select("leaf", "key", "doc_id", "line_no").join(templates, ["leaf", "key"]))
    recurring = (placed.select("leaf", "template", "needed", "doc_id").distinct().groupBy("leaf", "template", "needed").count()
                 .where(F.col("count") >= F.col("needed")).select("leaf", "template"))
    return placed.join(cut_lineage(recurring), ["leaf", "template"], "left_semi").select("doc_id", "line_no")


def drop_recurring_lines(docs: DataFrame, **rules: float) -> DataFrame:
    """Remove recurring template lines from every text.

    Returns ``doc_id``, ``text`` (the other lines, unchanged), ``n_lines`` and ``n_dropped``. Lines end at a line
    feed; blank ones always stay. A null text stays null and has no
    lines. An empty table gives an empty result. ``rules`` are the parameters of ``recurring_lines``.
    """
    dropped = recurring_lines(docs, **rules).groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line_no").alias("dropped"))
    lines = F.split("text", "\n")
    gone = F.coalesce("dropped", F.array().cast("array<int>"))
    return docs.select("doc_id", "text").join(dropped, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(gone, i)), "\n").alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"), F.size(gone).cast("long").alias("n_dropped"))
