"""Stages of the corpus pipeline on small tables made up for the tests."""

from __future__ import annotations

import pytest
from test_operators import DOCS

import corpus_pipeline


def write_labels(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


@pytest.fixture
def docs(spark):
    texts = [None, "", "same words in both texts here", "same words in both texts here", "another text that stands alone today"]
    return spark.createDataFrame([(k, t, "a", [1], "d", 1, 1, 1, 1) for k, t in enumerate(texts)], DOCS)


def test_without_labels_all_documents_go_on(spark, docs, tmp_path):
    write_labels(spark, tmp_path, [])
    assert corpus_pipeline.keep_good_texts(spark, docs, str(tmp_path)).count() == 5


def test_stages_keep_columns_and_clean_texts(spark, docs, tmp_path):
    kept = corpus_pipeline.drop_exact_copies(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]
    near = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    assert near.columns == docs.columns
    assert sorted(r.doc_id for r in near.collect()) == [0, 2, 4]
    assert corpus_pipeline.mix_by_source(spark, docs, str(tmp_path)).columns == docs.columns


def test_kept_documents_are_found_without_the_drivers_memory(spark, docs):
    kept = corpus_pipeline.matching(docs, docs.select("doc_id"))
    kept.collect()
    plan = kept._jdf.queryExecution().executedPlan().toString()  # as it ran
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_whole_pipeline_on_no_documents(spark, tmp_path):
    write_labels(spark, tmp_path, [])
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
