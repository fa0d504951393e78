"""From raw documents to token sequences for training.

Each stage is a function of (spark, docs, tables_dir) that works on all documents the stage before it
kept. ``run`` writes each stage's result as Parquet and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, language_id, simhash, source_mix, token_arrays
from tidemark.llm.queries import WORD_TOKENIZER, tokenizer
from tidemark.session import new_run_dir


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts, texts without letters, and undecided ones.

    When no document has a language label, none can be recognised, and only null texts and texts without letters go.
    An empty table stays empty.
    """
    model = language_id.train(docs)
    return language_id.keep_identified(docs, model) if model.languages else docs.where(F.col("text").rlike(r"\p{L}"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates. Null and empty texts are one such group."""
    others = simhash.near_duplicates(docs).where("doc_id <> component_id")
    return docs.join(others.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item. Null and empty texts stay, as do all documents without a benchmark."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks: not at all, once or twice.

    Null is a source of its own. Null and empty texts have no words and cost nothing.
    """
    sizes = source_mix.with_sizes(docs)
    copies = source_mix.mix(sizes, source_mix.targets(sizes)).where("copies > 0").select("doc_id", F.col("copies").cast("int").alias("copies"))
    whole = docs.select("doc_id", F.struct(*docs.columns).alias("document"))
    return whole.join(copies, "doc_id").select(F.explode(F.array_repeat("document", F.col("copies"))).alias("document")).select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token sequences and describe each one as read back. Null and empty texts hold the end id alone."""
    folder = new_run_dir(spark, "corpus-tokens")
    return token_arrays.read_token_digests(token_arrays.write_token_sequences(docs, tokenizer(WORD_TOKENIZER), folder), folder)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
