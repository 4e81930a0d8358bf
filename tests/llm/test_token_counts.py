import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tamiz.llm import jobs
from tamiz.llm.corpus import DOCUMENTS
from tamiz.llm.token_counts import (
    ATTRIBUTION_RULES,
    SpanEncoder,
    count_tokens,
    concat_fields,
    line_sections,
)
from tamiz.llm.tokenizing import resolve_tokenizer_path
from tests.llm.texts import EDGE_CASE_ROWS, make_edge_case_documents
from tests.support import assert_rows, create_df, read_records


@pytest.fixture(scope="module")
def ranks():
    return resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def by_hand():
    """Return a reference implementation of token attribution, using another library's offsets for the same vocabulary."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True

    def attribute_tokens(doc_id, text, sections=None, rule="largest_overlap"):
        text = text or ""
        sections = (
            [("line", len(line) + 1) for line in text.split("\n")]
            if sections is None
            else sections
        )
        if not sections or sum(length for _, length in sections) < len(text):
            sections = [*sections, (None, len(text))]
        bounds = [
            min(end, len(text))
            for end in accumulate([length for _, length in sections], initial=0)
        ]
        char_to_section = [
            i for i, (_, length) in enumerate(sections) for _ in range(length)
        ]
        spans = tokenizer.encode(text, add_special_tokens=False).offsets
        token_counts = Counter()
        crossing_counts = Counter()
        for start, end in spans:
            section_ids = char_to_section[start:end]
            assigned_id = {"first": section_ids[0], "last": section_ids[-1]}.get(
                rule, max(section_ids, key=section_ids.count)
            )
            token_counts[assigned_id] += 1
            crossing_counts[assigned_id] += section_ids[0] != section_ids[-1]
        return [
            (
                doc_id,
                i,
                name,
                bounds[i],
                bounds[i + 1],
                token_counts[i],
                crossing_counts[i],
                len(spans),
            )
            for i, (name, _) in enumerate(sections)
        ]

    return attribute_tokens


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_tokens_spanning_sections_follow_attribution_rule(spark, ranks, by_hand, rule):
    rng = random.Random(0)
    fragments = ["understanding", " international", "\n\n", " é", "漢", "🙂", "a"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(200)]
    rows = [
        (i, text, [(f"s{n}", rng.randrange(7)) for n in range(i % 12)])
        for i, text in enumerate(texts)
    ]
    docs_df = create_df(
        spark,
        "doc_id long, text string, parts array<struct<title: string, size: int>>",
        *rows,
    ).coalesce(2)
    actual_df = count_tokens(docs_df, ranks, F.col("parts"), rule)
    assert_rows(actual_df, [counts for row in rows for counts in by_hand(*row, rule)])


def test_counts_tokens_per_line_for_edge_case_rows(spark, ranks, by_hand):
    actual_df = count_tokens(make_edge_case_documents(spark), ranks, line_sections())
    assert_rows(
        actual_df, [counts for row in EDGE_CASE_ROWS for counts in by_hand(*row)]
    )


def test_counts_tokens_per_field_in_concatenated_text(spark, ranks):
    records_df = create_df(
        spark,
        "doc_id long, title string, note string, body string",
        (1, "Hello", None, "wide world"),
    )
    actual_df = count_tokens(
        concat_fields(records_df, ["title", "note", "body"], " "),
        ranks,
        F.col("sections"),
    )
    assert_rows(
        actual_df.select("name", "n_tokens", "n_crossing"),
        [("title", 1, 0), ("note", 0, 0), ("body", 2, 1)],
    )


def test_spans_cover_long_whitespace_run_without_gaps(ranks):
    starts, ends = SpanEncoder(ranks).spans(pa.array(["a" + " " * 1_200_000 + "b"]))
    assert starts[0] == 0 and (starts[1:] == ends[:-1]).all() and ends[-1] == 1_200_002


def test_job_counts_tokens_per_line_for_sample_documents(
    spark, small_data_dir, by_hand
):
    docs = read_records(small_data_dir, DOCUMENTS)
    expected = [
        counts for doc in docs for counts in by_hand(doc["doc_id"], doc["text"])
    ]
    assert_rows(jobs.line_token_counts(spark, small_data_dir), expected)
