"""Tests for each stage of the corpus pipeline. The toxic text, benchmark question and credential are synthetic."""

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from tamiz.llm import jobs
from tamiz.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from tests.llm.test_classifiers import make_toxic_text
from tests.llm.test_packing import tokenize_full_texts, get_validated_sequence_lengths
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, write_table

BENCHMARK_QUESTION = "Which of the seven moons of the planet turns the other way round when the tide is low at noon?"
TOXIC_DOCS = [(i, make_toxic_text(i)) for i in range(100, 160)]
DUPLICATE_DOCS = [
    (20, generate_text(200, 100)),
    (21, generate_text(200, 100) + " and so on"),
    (200, generate_text(200, 100)),
]
CONTAMINATED_DOCS = [(30, f"{generate_text(30, 100)} {BENCHMARK_QUESTION}")]
LEAKING = (40, "log in with password=correct-horse now")
MASKED = (40, "log in with password=[SECRET] now")
CLEAN_DOCS = [(i, generate_text(i, i - 150)) for i in range(201, 400)]
ROWS = [*TOXIC_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS, LEAKING, *CLEAN_DOCS]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        {"doc_id": i, "toxic": toxic}
        for toxic, rows in enumerate([CLEAN_DOCS[20:], TOXIC_DOCS[10:]])
        for i, _ in rows
    ]
    write_table(
        corpus_dir,
        DOCUMENTS,
        [{"doc_id": doc_id, "text": text} for doc_id, text in ROWS],
    )
    write_table(corpus_dir, LABELS, labels)
    write_table(corpus_dir, BENCHMARK, [{"item_id": 1, "text": BENCHMARK_QUESTION}])
    return str(corpus_dir)


def test_each_stage_only_affects_targeted_rows_with_edge_case_input(spark, folder):
    deduplicated_rows = [row for row in dict.fromkeys(EDGE_CASE_ROWS) if row[0] != 9]
    expected_by_stage = {
        "toxicity": [
            *EDGE_CASE_ROWS,
            *DUPLICATE_DOCS,
            *CONTAMINATED_DOCS,
            LEAKING,
            *CLEAN_DOCS,
        ],
        "near_duplicates": [
            *deduplicated_rows,
            DUPLICATE_DOCS[0],
            *CONTAMINATED_DOCS,
            LEAKING,
            *CLEAN_DOCS,
        ],
        "decontamination": [
            *deduplicated_rows,
            DUPLICATE_DOCS[0],
            LEAKING,
            *CLEAN_DOCS,
        ],
        "secrets": [*deduplicated_rows, DUPLICATE_DOCS[0], MASKED, *CLEAN_DOCS],
    }
    input_df = docs_df = make_edge_case_documents(spark, ROWS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(spark, docs_df, folder).checkpoint()
        assert docs_df.dtypes == input_df.dtypes
        assert_rows(
            docs_df.select("doc_id", "text", "label"),
            [(*row, "extra") for row in expected_by_stage[name]],
        )


def test_run_packs_remaining_documents_and_skips_completed_stages_on_resume(
    spark, folder, tmp_path, monkeypatch
):
    pieces = corpus_pipeline.run(spark, folder, str(tmp_path)).collect()
    doc_ids, texts = zip(DUPLICATE_DOCS[0], MASKED, *CLEAN_DOCS)
    assert sorted(pd.read_parquet(tmp_path / "secrets").doc_id) == list(doc_ids)
    packed_tokens = np.frombuffer(
        b"".join(piece.ids for piece in sorted(pieces)), "<u4"
    ).tolist()
    assert packed_tokens == [
        token for tokens in tokenize_full_texts(texts) for token in [*tokens, 1]
    ]
    assert max(get_validated_sequence_lengths(pieces)) <= 2048

    def fail_if_called(*_):
        raise AssertionError("A finished stage ran again")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, fail_if_called) for name, _ in corpus_pipeline.STAGES],
    )
    assert_rows(corpus_pipeline.run(spark, folder, str(tmp_path)), pieces)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, documents(spark, []), folder
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.quality_rules,
        jobs.target_likeness,
        jobs.line_token_counts,
        jobs.license_findings,
        jobs.quality_scores,
    ],
    ids=lambda job: job.__name__,
)
def test_standalone_jobs_return_no_rows_for_empty_input(spark, tmp_path, job):
    write_table(tmp_path, DOCUMENTS, [])
    write_table(tmp_path, LABELS, [])
    assert job(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        jobs.duplicate_groups,
        jobs.target_likeness,
        jobs.line_token_counts,
        jobs.packed_pieces,
        jobs.quality_scores,
    ],
    ids=lambda job: job.__name__,
)
def test_vectorized_jobs_handle_batch_of_only_null_and_empty_texts(
    spark, tmp_path, job
):
    write_table(tmp_path, DOCUMENTS, [{"doc_id": 1}, {"doc_id": 2, "text": ""}])
    write_table(
        tmp_path, LABELS, [{"doc_id": doc_id, "quality": 1} for doc_id in (1, 2)]
    )
    assert sorted(row.doc_id for row in job(spark, str(tmp_path)).collect()) == [1, 2]
