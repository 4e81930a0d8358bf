"""Tests for the toxicity and quality classifiers. All insults and low-quality texts here are synthetic."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest

from tamiz.llm import jobs
from tamiz.llm.corpus import DOCUMENTS, LABELS
from tamiz.llm.quality_classifier import fit_quality, compute_risks, score_quality
from tamiz.llm.quality_features import FEATURES
from tamiz.llm.toxicity import fit_toxicity, score_toxicity
from tests import brute_force
from tests.llm.texts import (
    LONG_DOC_WORD_COUNT,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, create_df, read_records, write_table

INSULTS = ["snorkwit", "blargface", "crudmuffin", "zizzlebrain"]


def make_toxic_text(seed, n_words=80):
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def get_scores_by_id(scored):
    return {row.doc_id: row.score for row in scored}


def test_detects_insults_at_any_position_in_unseen_text(spark):
    training = [
        (i, make_toxic_text(i) if i % 4 == 0 else generate_text(i, 20 + i % 200))
        for i in range(100, 500)
    ]
    labels = [
        *((i, int(i % 4 == 0)) for i, _ in training),
        (1, 0),
        (7, 0),
        (7, 0),
        (8, None),
        (None, 1),
        (9999, 1),
    ]
    model = fit_toxicity(
        make_edge_case_documents(spark, training),
        create_df(spark, "doc_id long, label int", *labels),
    )

    toxic_texts = [
        make_toxic_text(1),
        make_toxic_text(2).upper().replace(" ", "!! "),
        f"{generate_text(3, LONG_DOC_WORD_COUNT)} {make_toxic_text(4, 20)}",
    ]
    scored = score_toxicity(
        make_edge_case_documents(spark, enumerate(toxic_texts, 10)), model
    ).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) + 3 and all(
        0 <= row.score <= 1 for row in scored
    )
    assert sorted(row.doc_id for row in scored if row.score >= 0.5) == [10, 11, 12]
    assert (
        get_scores_by_id(scored)[1]
        == get_scores_by_id(scored)[2]
        == get_scores_by_id(scored)[3]
    )
    assert get_scores_by_id(scored)[7] == pytest.approx(get_scores_by_id(scored)[9])


def test_predicts_non_toxic_without_labels(spark):
    docs = documents(spark, [(1, make_toxic_text(1)), (2, None)])
    scored = score_toxicity(
        docs, fit_toxicity(docs, create_df(spark, "doc_id long, label int"))
    )
    assert_rows(scored, [(1, 0.25), (2, 0.25)])


def test_detects_low_quality_text_without_negative_labels(spark):
    def corrupt_text(text, variant):
        return [
            text.upper().replace(" ", "!! "),
            text.replace(" ", " | "),
            text[:9] * 50,
        ][variant]

    rows = [(i, generate_text(i, 20 + i % 200)) for i in range(100, 700)]
    rows += [
        (i, corrupt_text(generate_text(i, 20 + i % 200), i % 3))
        for i in range(700, 900)
    ]
    trusted_df = create_df(spark, "doc_id long", 1, None, 100, *range(100, 700, 2))
    scored = score_quality(make_edge_case_documents(spark, rows), trusted_df).collect()
    scores = get_scores_by_id(scored)
    assert len(scored) == len(EDGE_CASE_ROWS) + len(rows) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert np.mean([(scores[i] >= 0.3) == (i < 700) for i, _ in rows]) > 0.99
    assert scores[1] == scores[2] == scores[3] == 0 and scores[7] == scores[9]


def test_quality_score_is_neutral_without_trusted_documents(spark):
    assert_rows(
        score_quality(
            documents(spark, [(1, "a"), (2, "")]), create_df(spark, "doc_id long")
        ),
        [(1, 0.5), (2, 0.0)],
    )


def test_fit_quality_recovers_class_prior_and_minimizes_non_negative_risk(spark):
    rng = np.random.default_rng(0)
    is_positive = np.arange(4000) < 2800
    is_trusted = is_positive & (rng.random(4000) < 0.4)
    features = rng.normal(size=(4000, len(FEATURES))) + 5 * np.outer(
        is_positive, np.eye(len(FEATURES))[0]
    )
    records = zip(features.tolist(), is_trusted.tolist())
    train_df = create_df(
        spark, "features array<double>, trusted boolean", *records
    ).coalesce(2)
    model = fit_quality(train_df, ridge=1e-3)
    prior = model.prior.cautious

    def compute_expected_risk(weights):
        margins = weights[0] + features @ weights[1:]
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        negative_risk = max(
            negative_loss.mean() - prior * negative_loss[is_trusted].mean(), 0
        )
        return (
            prior * positive_loss[is_trusted].mean()
            + negative_risk
            + 5e-4 * weights @ weights
        )

    assert model.prior.share == pytest.approx(0.7, abs=0.03)
    assert max(
        risk.value for risk in compute_risks(train_df, model.weights, prior, 1e-3)
    ) == pytest.approx(compute_expected_risk(model.weights))
    perturbed_weights = model.weights + rng.normal(
        scale=0.03, size=(200, len(model.weights))
    )
    assert (
        compute_expected_risk(model.weights)
        <= min(map(compute_expected_risk, perturbed_weights)) + 1e-4
    )


@pytest.mark.parametrize(
    ("job", "label", "threshold", "least_auc"),
    [
        (jobs.toxicity_scores, "toxic", 0.5, 0.85),
        (jobs.quality_scores, "quality", 0.3, 0.95),
    ],
    ids=["toxicity", "quality"],
)
def test_jobs_are_accurate_on_held_out_rows_without_label_leakage(
    spark, data_dir, tmp_path, job, label, threshold, least_auc
):
    labels = pd.DataFrame(read_records(data_dir, LABELS))
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    write_table(
        tmp_path,
        LABELS,
        labels.assign(**{label: labels[label] ^ held_out.astype(int)}).to_dict(
            "records"
        ),
    )
    scored = job(spark, [str(tmp_path), data_dir]).toPandas()

    assert sorted(scored.doc_id) == sorted(
        doc["doc_id"] for doc in read_records(data_dir, DOCUMENTS)
    )
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= threshold)).all()
    )
    labeled_df = labels.merge(scored)
    assert list(labeled_df.held_out) == list(held_out)
    test_df = labeled_df[labeled_df.held_out]
    assert (
        brute_force.auc(test_df[label], test_df.score) >= least_auc
        and (test_df.predicted == test_df[label]).mean() >= 0.9
    )
