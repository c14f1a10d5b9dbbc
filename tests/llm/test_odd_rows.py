"""Every corpus operator and pipeline stage on odd, empty and clashing rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from chatsieve.llm import (decontamination, language_model, mixing, quality_rules, secret_scan, simhash,
                           token_counts)

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BY_ROW = {
    "score": lambda docs, labels: language_model.score(docs, language_model.train(docs.select("text"))),
    "tokens": lambda docs, labels: token_counts.count_tokens(docs, MODEL, 4096),
    "secrets": lambda docs, labels: secret_scan.scan(docs),
    "groups": lambda docs, labels: simhash.near_duplicates(docs, 3, 2),
    "quality": lambda docs, labels: quality_rules.assess(docs, labels),
}


@pytest.mark.parametrize("name", BY_ROW)
def test_one_row_for_each_row(name, odd_documents, no_documents, labels):
    found = BY_ROW[name](odd_documents, labels).collect()
    assert len(found) == 10 and sum(r.doc_id is None for r in found) == 2
    assert BY_ROW[name](no_documents, labels).count() == 0


@pytest.fixture
def tables(tmp_path, labels, benchmark):
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_keep_columns(name, stage, spark, odd_documents, no_documents, tables):
    found = stage(spark, odd_documents, tables)
    assert found.columns[:len(odd_documents.columns)] == odd_documents.columns
    assert all((r.copy, r.node, r.kept) == ("c", 5, "k") for r in found.collect())
    assert stage(spark, no_documents, tables).count() == 0


def test_one_document_of_each_group_stays(odd_documents):
    kept = simhash.drop_near_duplicates(odd_documents).collect()
    assert sum(r.doc_id == 1 for r in kept) == 1
    assert sum(not (r.text or "").strip() for r in kept) == 1


def test_clean_documents_stay(odd_documents, benchmark):
    assert decontamination.drop_leaking(odd_documents, benchmark).count() == 10
    assert decontamination.drop_leaking(odd_documents, benchmark.where("false")).count() == 10


def test_source_without_weight_is_mixed_in(odd_documents):
    assert mixing.mix(odd_documents, {}).columns[-1] == "copy_"


def test_pipeline_runs_from_stored_tables(spark, odd_documents, tables):
    odd_documents.write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).count() > 0
