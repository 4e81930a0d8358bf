import random
from collections import Counter

from pyspark.sql import functions as F

from tamiz.llm import jobs, sql
from tamiz.llm.frequent_lines import strip_frequent_lines
from tamiz.llm.text_statistics import text_statistics
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql, assert_rows


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_counts(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab#🙂   \n\n\r ", k=rng.randrange(120)))
        for _ in range(300)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, "a a a", "a a a a", "a b c x a b c", "la " * 100_000], 10),
    ]
    actual_df = documents(spark, rows).select("doc_id", text_statistics(F.col("text")))
    assert_rows(
        actual_df, [(doc_id, *compute_expected_counts(text)) for doc_id, text in rows]
    )


def test_strips_lines_by_document_count_or_fraction_per_host(spark):
    def make_body(seed):
        return generate_text(seed, 40)

    cases = [
        (
            f"Page {i} of 99 | HOME\n{make_body(i)}\n---",
            "large",
            f"{make_body(i)}\n---",
            1,
            False,
        )
        for i in range(4)
    ]
    cases += [
        (f"{make_body(i)}\nTop\nTop\nTop\nTop", "large", None, 0, False)
        for i in range(4, 7)
    ]
    cases += [
        (
            "page 7 of 8, home!\nLittle else\npage 1 of 1: Home",
            "large",
            "Little else",
            2,
            True,
        )
    ]
    cases += [(f"Page 1 of 2 | HOME\n{make_body(8)}", "other", None, 0, False)]
    cases += [
        (f"{make_body(i)}\nImprint", "small", make_body(i), 1, False) for i in (9, 10)
    ]
    rows = [(doc_id, text, host) for doc_id, (text, host, *_) in enumerate(cases, 10)]
    expected = [
        (i, text, cleaned or text, n, depleted)
        for i, (text, _, cleaned, n, depleted) in enumerate(cases, 10)
    ]
    expected += [
        (doc_id, text or "", text or "", 0, False) for doc_id, text in EDGE_CASE_ROWS
    ]

    docs_df = make_edge_case_documents(spark, [*rows, rows[0], rows[4]])
    stripped_df = strip_frequent_lines(
        docs_df, max_documents=3, max_share=0.5, min_documents=2
    )
    assert_rows(stripped_df, [*expected, expected[0], expected[4]])


def test_quality_rules_job_matches_sql(spark, data_dir):
    assert_matches_sql(
        jobs.quality_rules(spark, data_dir), sql.QUALITY_RULES_SQL, data_dir
    )
