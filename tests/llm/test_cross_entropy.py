import math
from collections import Counter
from statistics import fmean

import pytest

from tamiz.llm import cross_entropy, jobs
from tamiz.llm.corpus import DOCUMENTS
from tamiz.llm.cross_entropy import cross_entropy_difference
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import assert_rows, create_df, read_records

ROWS = [
    (
        doc_id,
        (
            generate_text(doc_id, 150)
            if doc_id < 50
            else generate_text(doc_id, 150).upper()
        ),
    )
    for doc_id in range(10, 70)
]


def compute_expected_scores(rows, target_ids, order=2, min_count=2):
    target_word_counts = Counter(
        word
        for doc_id, text in rows
        if doc_id in target_ids
        for word in split_words(text)
    )
    vocabulary = {word for word, n in target_word_counts.items() if n >= min_count}

    def extract_ngrams(text):
        tokens = [
            word if word in vocabulary else " unknown" for word in split_words(text)
        ] + [" boundary"]
        return [
            tuple(
                tokens[(end - offset) % len(tokens)]
                for offset in reversed(range(order))
            )
            for end in range(len(tokens))
        ]

    doc_ngrams = [extract_ngrams(text) for _, text in rows]
    doc_counts = [
        Counter(ngram[start:] for ngram in ngrams for start in range(order + 1))
        for ngrams in doc_ngrams
    ]
    target_counts = Counter()
    background_counts = Counter()
    for (doc_id, _), counts in zip(rows, doc_counts):
        background_counts.update(counts)
        target_counts.update(counts if doc_id in target_ids else ())

    def compute_surprisal(ngram, counts, held_out):
        probability = 1 / (len(vocabulary) + 2)
        for start in reversed(range(order)):
            if context_count := counts[ngram[start:-1]] - held_out[ngram[start:-1]]:
                probability = (
                    0.6
                    * (counts[ngram[start:]] - held_out[ngram[start:]])
                    / context_count
                    + 0.4 * probability
                )
        return -math.log2(probability)

    for (doc_id, _), ngrams, counts in zip(rows, doc_ngrams, doc_counts):
        target_loss = fmean(
            compute_surprisal(
                ngram, target_counts, counts if doc_id in target_ids else Counter()
            )
            for ngram in ngrams
        )
        background_loss = fmean(
            compute_surprisal(ngram, background_counts, counts) for ngram in ngrams
        )
        yield doc_id, doc_id in target_ids, len(
            ngrams
        ), target_loss, background_loss, target_loss - background_loss


@pytest.mark.parametrize(("order", "min_count"), [(2, 40), (4, 2)])
def test_losses_match_reference_across_blocks_and_shards(
    spark, monkeypatch, order, min_count
):
    monkeypatch.setattr(cross_entropy, "_BLOCK_BYTES", 5_000)
    target_ids = [1, 7, 7, 999, *range(10, 40)]
    docs = make_edge_case_documents(spark, ROWS)
    target_df = create_df(spark, "doc_id long", *target_ids, None)
    result = cross_entropy_difference(
        docs, target_df, order, min_count, shard_tokens=9_000
    ).collect()
    assert_rows(
        result,
        compute_expected_scores(
            [*EDGE_CASE_ROWS, *ROWS], set(target_ids), order, min_count
        ),
        abs_tol=1e-9,
    )


@pytest.mark.parametrize("order", [2, 5])
def test_large_vocabulary_is_not_truncated(spark, monkeypatch, as_if_large, order):
    monkeypatch.setattr(cross_entropy, "_BLOCK_BYTES", 100_000)
    rows = [
        (
            doc_id,
            " ".join(f"w{i}" for i in range(2_000 * doc_id, 2_000 * doc_id + 4_000)),
        )
        for doc_id in range(45)
    ]
    docs = documents(spark, rows)
    target_df = create_df(spark, "doc_id long", *range(40))
    result = cross_entropy_difference(docs, target_df, order, shard_tokens=20_000)
    assert_rows(
        result, compute_expected_scores(rows, set(range(40)), order), abs_tol=1e-9
    )


def test_two_stage_merge_of_shard_requests_preserves_losses(spark, monkeypatch):
    monkeypatch.setattr(cross_entropy, "_BLOCK_BYTES", 2_000)
    monkeypatch.setattr(cross_entropy, "_FAN_OUT", 3)
    rows = [*ROWS, (1, None), (None, "")]
    docs = documents(spark, rows)
    target_df = create_df(spark, "doc_id long", *range(10, 40))
    result = cross_entropy_difference(docs, target_df, shard_tokens=700)
    assert_rows(result, compute_expected_scores(rows, set(range(10, 40))), abs_tol=1e-9)


def test_unseen_in_domain_documents_score_lower_than_out_of_domain(spark):
    result = cross_entropy_difference(
        documents(spark, ROWS), create_df(spark, "doc_id long", *range(10, 40))
    )
    scores = {row.doc_id: row.score for row in result.collect()}
    assert max(scores[doc_id] for doc_id in range(40, 50)) < min(
        scores[doc_id] for doc_id in range(50, 70)
    )


def test_empty_target_treats_all_words_as_out_of_vocabulary(spark):
    rows = [(1, "a b a"), (2, None)]
    result = cross_entropy_difference(
        documents(spark, rows), create_df(spark, "doc_id long")
    )
    assert_rows(result, compute_expected_scores(rows, set()))


def test_job_matches_reference_on_all_sample_documents(spark, small_data_dir):
    result = jobs.target_likeness(spark, small_data_dir).collect()
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_records(small_data_dir, DOCUMENTS)
    ]
    assert_rows(
        result,
        compute_expected_scores(rows, {row.doc_id for row in result if row.in_target}),
        abs_tol=1e-9,
    )
    assert 0 < sum(row.in_target for row in result) < len(result)
