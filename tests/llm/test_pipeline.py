"""The pipeline's stages on odd rows, and the whole pipeline."""

import pytest

import corpus_pipeline
from tests.llm.corpus import WORDS, prose
from tidemark.llm import language_id

SCHEMA = "doc_id long, text string, lang string, source string, copy string, copies long, document string, size int"
ITEM = prose(900, 30)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A made-up corpus: languages, copies, a benchmark passage, odd texts, and columns whose names the stages use themselves."""
    langs = [lang for lang in WORDS for _ in range(40)]
    texts = [prose(i, 60, lang) for i, lang in enumerate(langs)]
    texts += [texts[0], texts[0] + " ", f"{prose(901, 40)} {ITEM} {prose(902, 40)}", None, "", "12 !?", prose(903, 6000)]
    langs += ["en"] * 7
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, langs[i] if i % 5 else None, ["web", "books", None][i % 3], "c", 7, "d", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(df):
    return sorted(r.doc_id for r in df.collect())


def test_each_stage_keeps_the_right_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    everything = set(kept(docs))
    assert set(kept(corpus_pipeline.identify_languages(spark, docs, tables))) == everything - {123, 124, 125}
    assert set(kept(corpus_pipeline.drop_near_duplicates(spark, docs, tables))) == everything - {120, 121, 124}
    assert set(kept(corpus_pipeline.drop_benchmark_leaks(spark, docs, tables))) == everything - {122}
    mixed = corpus_pipeline.mix_sources(spark, docs, tables)
    assert mixed.columns == docs.columns and {(r["copy"], r["copies"], r.document) for r in mixed.collect()} == {("c", 7, "d")}
    assert max(kept(mixed).count(i) for i in everything) == 2
    assert kept(corpus_pipeline.write_tokens(spark, docs, tables)) == sorted(everything)


def test_stages_of_an_empty_table(spark, tables):
    none = spark.read.parquet(f"{tables}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tables).count() == 0


def test_whole_pipeline(spark, tables):
    rows = corpus_pipeline.run(spark, tables).collect()
    found = {r.doc_id for r in rows}
    assert not found & {120, 121, 122, 123, 124, 125} and len(found) > 60
    starts = sorted((r.start, r.n_tokens) for r in rows)
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:]))


def test_rare_letters_have_a_language(spark):
    rare = "".join(chr(0x20000 + i) for i in range(50))
    docs = spark.createDataFrame([(i, rare if i % 2 else prose(i, 20), "zh" if i % 2 else "en") for i in range(20)], "doc_id long, text string, lang string")
    found = language_id.identify(docs, language_id.train(docs)).collect()
    assert {(r.doc_id % 2, r.lang_pred) for r in found} == {(0, "en"), (1, "zh")}
