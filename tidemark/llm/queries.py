"""One entry point for each corpus operator: ``(spark, tables_dir) -> DataFrame`` over whole tables.

The folder holds ``documents``, ``benchmark`` and ``embeddings`` as Parquet. Tokenizer files come from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (byte_pairs, decontamination, embedding_links, language_id, licenses, line_templates, passages, simhash,
                          source_mix, token_alignment, token_arrays, token_counts)
from tidemark.session import new_run_dir

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token sequences and describe each one as read back from the files."""
    folder = new_run_dir(spark, "token-sequences")
    shards = token_arrays.write_token_sequences(_table(spark, tables_dir, "documents"), tokenizer(WORD_TOKENIZER), folder)
    return token_arrays.read_token_digests(shards, folder)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a fifth of the documents, by a checksum of the id, is never learned from."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of half as many words again takes, with sources weighing 5, 2, 1 in turn."""
    sizes = source_mix.with_sizes(_table(spark, tables_dir, "documents"))
    return source_mix.mix(sizes, source_mix.targets(sizes)).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4096 tokens."""
    return token_counts.token_counts(_table(spark, tables_dir, "documents"), tokenizer(PIECE_TOKENIZER))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier in the corpus."""
    kept = passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of benchmark items in the documents."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of each document: counts, first and last place, labels."""
    found = licenses.scan_licenses(_table(spark, tables_dir, "documents"))
    exact = F.filter("found", lambda x: x["exact"])
    labels = lambda hits: F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda x: x["label"]))), ",")
    begins = F.transform(exact, lambda x: x["begin"])
    return found.select("doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(begins).alias("first_word"), F.array_max(begins).alias("last_word"),
                        labels(exact).alias("base_labels"), labels(F.col("found")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("found", lambda x: x["score"])), F.lit(0.0)).alias("score"))


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of near duplicates."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between embeddings with a cosine of 0.9 or more; one vector of each group is kept."""
    return embedding_links.link_embeddings(_table(spark, tables_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def recurring_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the template lines that recur across documents."""
    return line_templates.drop_recurring_lines(_table(spark, tables_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups and links between the tokens of two tokenizers, and how usual the links are in the corpus."""
    aligned = token_alignment.align_tokenizers(_table(spark, tables_dir, "documents"), tokenizer(BYTE_TOKENIZER), tokenizer(PIECE_TOKENIZER))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    folder = new_run_dir(spark, "token-alignment")
    aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links").write.parquet(f"{folder}/aligned")
    kept = spark.read.parquet(f"{folder}/aligned")
    token_alignment.count_links(kept).write.parquet(f"{folder}/counts")
    scores = token_alignment.score_links(kept, spark.read.parquet(f"{folder}/counts"))
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return kept.join(scores, "doc_id", "left").select("doc_id", "n_a", "n_b", "n_groups", *zero, "groups_sha256")


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the bytes decoded from them."""
    vocabulary = byte_pairs.read_vocabulary(tokenizer(BYTE_RANKS))
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(_table(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("bytes", 256).alias("decoded_sha256"))
