"""Tests for secret scanning and masking. All credentials in this module are fake."""

import base64
import hashlib
import math
import random
import re

import pytest

from tamiz.llm import jobs
from tamiz.llm.corpus import DOCUMENTS
from tamiz.llm.secret_samples import generate_labelled_samples
from tamiz.llm.secret_scan import MASK, fit_secret_model, mask_secrets, scan_secrets
from tests.llm.texts import (
    LONG_DOC_WORD_COUNT,
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, create_df, read_records, write_table

HEX = "0123456789abcdef" * 2
ACCESS_KEY_PREFIX = "AKIA" + "MADEUP" * 2
TOKEN = "Zq8Xv2Lk9Wm4Rt7Yp1Bn6Hc3"

# Identifiers built mostly from words that do not appear in the training samples.
IDENTIFIERS = """
    getElementsByTagName NullPointerException MAXIMUM_RETRY_INTERVAL internationalization spark_catalog_default
    XMLHttpRequestUpload usr/local/share/fonts Content-Disposition calculate_monthly_revenue_2024 WaitForSingleObject
    convertUtf8ToLatin1 kubernetes-dashboard-metrics OutOfMemoryError __attribute_deprecated__ strawberryMilkshake
""".split()


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(generate_labelled_samples(make_edge_case_documents(spark)))


def test_detects_unseen_random_strings_and_ignores_unseen_identifiers(model):
    rng = random.Random(5)
    encoders = [
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    ]
    keys = [
        encode(rng.randbytes(rng.randint(15, 40))).decode()
        for encode in encoders
        for _ in range(200)
    ]
    assert sum(bool(model.find(f"use {key} here")) for key in keys) >= 0.98 * len(keys)
    assert [
        name
        for name in [*IDENTIFIERS, "4000123412341234", "-" * 40]
        if model.find(name)
    ] == []


def test_transition_probabilities_are_interpolated_with_lower_orders(spark):
    samples = [
        ("ab", True),
        ("ab", True),
        ("b", False),
        ("é", False),
        (None, True),
        ("a", None),
    ]
    fitted_model = fit_secret_model(
        create_df(spark, "value string, is_random boolean", *samples),
        order=1,
        backoff=0.5,
    )
    random_prob = 0.5 + 0.5 * (0.25 + 0.5 / 67)
    non_random_prob = 0.5 * 0.5 / 67
    assert fitted_model.log_likelihood_ratio("a") == pytest.approx(
        math.log(random_prob / non_random_prob)
    )


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        (f'🙂 TOKEN" = "{HEX}"', [("assign", 12, 44), ("hex", 12, 44)]),
        (f"ApiKey:{ACCESS_KEY_PREFIX}", [("assign", 7, 23), ("access", 7, 23)]),
        (f"{ACCESS_KEY_PREFIX[:-1]} {HEX[:-1]}x password=1234567 ſecret=abcdefgh", []),
        ("token=secret: abcdefghij", []),
        ("passwd\t=abcdefgh secret  :  'abcdefgh'", [("assign", 29, 37)]),
    ],
)
def test_detects_known_secret_patterns(model, text, spans):
    assert [span for span in model.find(text) if span.kind != "random"] == spans


def test_edge_case_rows_are_fully_scanned_and_masked(spark, model):
    long_text = generate_text(1, LONG_DOC_WORD_COUNT)
    rows = [
        (10, f"{long_text} {TOKEN}"),
        (None, f"a token={HEX}.tail b {ACCESS_KEY_PREFIX}"),
    ]
    spans = [
        [("random", len(long_text) + 1, len(long_text) + 25)],
        [("assign", 8, 45), ("hex", 8, 40), ("access", 48, 64)],
    ]
    docs_df = make_edge_case_documents(spark, rows)

    actual = [
        (row.doc_id, list(map(tuple, row.spans)))
        for row in scan_secrets(docs_df, model).collect()
    ]
    assert_rows(
        actual,
        [*((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS), *zip([10, None], spans)],
    )
    masked_rows = [(10, f"{long_text} {MASK}"), (None, f"a token={MASK} b {MASK}")]
    expected = [
        *((*row, None) for row in EDGE_CASE_ROWS),
        *((*row, len(row[1])) for row in masked_rows),
    ]
    assert mask_secrets(docs_df, model).dtypes == docs_df.dtypes
    assert_rows(
        mask_secrets(docs_df, model).select("doc_id", "text", "n_chars"), expected
    )


def test_job_hashes_pattern_spans_and_lists_all_spans(spark, data_dir, tmp_path):
    assignment_regex = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assignment_regex, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    docs = [
        *read_records(data_dir, DOCUMENTS),
        {"doc_id": -1, "text": f"{ACCESS_KEY_PREFIX} {TOKEN}"},
        {"doc_id": -2},
    ]
    expected = []
    for doc in docs:
        matches = [
            (kind, m, group, min_len)
            for kind, regex, group, min_len in patterns
            for m in re.finditer(regex, doc.get("text", ""))
        ]
        spans = sorted(
            [
                (kind, *m.span())
                for kind, m, group, min_len in matches
                if len(m[group]) >= min_len
            ],
            key=lambda s: s[1],
        )
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [serialized.count(kind) for kind, *_ in patterns]
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                *counts,
                digest,
                serialized + ",random:17:41" * (doc["doc_id"] == -1),
            )
        )
    write_table(tmp_path, DOCUMENTS, docs)
    assert_rows(jobs.secret_findings(spark, str(tmp_path)), expected)


def test_job_starts_assignment_spans_at_keyword_and_filters_by_value_length(
    spark, tmp_path
):
    cases = [
        (f'🙂 TOKEN" = "{HEX}"', (1, 0, 1), "assign:2:44,hex:12:44"),
        (f"my_ApiKey:{ACCESS_KEY_PREFIX}", (1, 1, 0), "assign:3:26,access:10:26"),
        ("password = 1234567 passwd=12345678", (1, 0, 0), "assign:19:34"),
        (None, (0, 0, 0), ""),
    ]
    write_table(
        tmp_path,
        DOCUMENTS,
        [{"doc_id": i, "text": text} for i, (text, *_) in enumerate(cases)],
    )
    expected = [
        (i, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for i, (_, counts, spans) in enumerate(cases)
    ]
    assert_rows(jobs.secret_findings(spark, str(tmp_path)), expected)
