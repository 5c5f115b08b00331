"""The corpus pipeline on odd and empty documents."""

import os

import pytest

import corpus_pipeline

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_stages_keep_the_columns_and_drop_copies(spark, odd_docs):
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, ROOT)
        assert docs.columns == odd_docs.columns
    assert not {1, 6} & {x.doc_id for x in corpus_pipeline.distinct_texts(spark, odd_docs, ROOT).collect()}


def _documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


@pytest.mark.parametrize("stage", [corpus_pipeline.distinct_texts, corpus_pipeline.distinct_contents])
def test_copies_are_dropped_by_row(spark, stage):
    """Repeated rows, two texts under one id, and a copy without an id. Made-up texts."""
    docs = _documents(spark, [(9, "a landed twice", "a"), (9, "a landed twice", "a"), (5, "shared text", "a"), (5, "only here", "a"),
                              (7, "shared text", "a"), (None, "shared text", "a"), (None, "no id", "a"), (None, "no id", "a")])
    found = stage(spark, docs, ROOT).collect()
    assert sorted(x.text for x in found) == ["a landed twice", "no id", "only here", "shared text"]
    assert {x.doc_id for x in found if x.text == "shared text"} == {7 if stage is corpus_pipeline.distinct_texts else 5}


def test_columns_of_any_name_stay_as_they_are(spark, odd_docs):
    names = ["turn", "n", "row_key", "row_file", "row_place", "first_key", "copies", "doc", "group", "Chosen", "place", "col"]
    docs = odd_docs.selectExpr("*", *[f"crc32(concat(coalesce(text, ''), '{x}')) AS `{x}`" for x in names])
    whole = {tuple(x) for x in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, ROOT)
        assert found.columns == docs.columns and {tuple(x) for x in found.collect()} <= whole
    assert corpus_pipeline.encoded(spark, docs, ROOT).count() == docs.count()


def test_files_read_twice_are_copies(spark, tmp_path):
    path = f"file://{tmp_path}/docs"
    _documents(spark, [(1, "one", "a"), (2, "two", "a")]).write.parquet(path)
    assert corpus_pipeline.distinct_texts(spark, spark.read.parquet(path, path), ROOT).count() == 2


def test_mixture_of_rows_with_one_id_keeps_to_the_budget(spark):
    docs = _documents(spark, [(5, f"text {k}", "abc"[k % 3]) for k in range(90)])
    found = corpus_pipeline.mixed_sources(spark, docs, ROOT)
    assert 85 <= found.count() <= 90 and found.distinct().count() < 90


def test_empty_documents_give_empty_results(spark, odd_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_docs.where("false"), ROOT).count() == 0


def test_the_whole_pipeline_encodes_what_it_keeps(spark):
    tokens = corpus_pipeline.run(spark, ROOT)
    assert tokens.columns == ["doc_id", "ids", "text"] and 0 < tokens.count() <= 600
    texts = {x.doc_id: " ".join(x.text.split()) for x in spark.read.parquet(f"{ROOT}/documents.parquet").collect()}
    same = [" ".join(x.text.split()) == texts[x.doc_id] for x in tokens.collect()]
    assert sum(same) > 0.9 * len(same)
