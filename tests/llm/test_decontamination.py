"""Tests for benchmark decontamination. All benchmark questions here are synthetic."""

from tamiz.llm import jobs
from tamiz.llm.corpus import BENCHMARK, DOCUMENTS
from tamiz.llm.decontamination import drop_contaminated, flag_contaminated
from tests.llm.texts import (
    LONG_DOC_WORD_COUNT,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, create_df, read_records

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to school while {1} walks {3} {4} to the library. "
    "How many {5} farther does {6} walk than {7} on the way there?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Mara", "Tobin", 3, 7, "miles", "miles", "Tobin", "Mara"
)
SHORT_QUESTION = "Why is the sky green?"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
    (4, None),
    (5, ""),
]
BENCHMARK_ITEMS += [(6, generate_text("long item", 30_000))]


def test_flags_question_variants_with_consistent_substitutions(spark):
    variant = QUESTION_TEMPLATE.format(
        "Ilse", "Quon", "1,200.5", "nine", "km", "km", "Quon", "Ilse"
    )
    cases = [
        (
            f"{generate_text(1, 50)} {ORIGINAL_QUESTION} {generate_text(2, 50)}",
            [1],
            1.0,
            False,
        ),
        (ORIGINAL_QUESTION.upper().replace(" ", "\n "), [1], 1.0, False),
        (variant, [1], 1.0, True),
        (f"{ORIGINAL_QUESTION} {variant} {SHORT_QUESTION.lower()}", [1, 2], 1.0, True),
        (f"{generate_text(3, LONG_DOC_WORD_COUNT)} {SHORT_QUESTION}", [2], 1.0, False),
        (" ".join(ORIGINAL_QUESTION.split()[:14]), [1], 14 / 27, False),
        (" ".join(BENCHMARK_ITEMS[-1][1].split()[-30:]), [6], 0.001, False),
        (" ".join(ORIGINAL_QUESTION.split()[:10]), [], 0.0, False),
        (
            QUESTION_TEMPLATE.format(
                "Ilse", "Quon", 2, 9, "km", "hours", "Petra", "Yusuf"
            ),
            [],
            0.0,
            False,
        ),
        (" ".join(map(str, range(50, 80))), [], 0.0, False),
    ]
    rows = [
        *enumerate([text for text, *_ in cases], 10),
        (8, SHORT_QUESTION),
        (None, SHORT_QUESTION),
    ]
    expected = [
        (doc_id, bool(item_ids), item_ids, *rest)
        for doc_id, (_, item_ids, *rest) in enumerate(cases, 10)
    ]
    expected += [(doc_id, True, [2], 1.0, False) for doc_id in (8, None)]
    expected += [(doc_id, False, [], 0.0, False) for doc_id, _ in EDGE_CASE_ROWS]
    benchmark = create_df(spark, "item_id long, text string", *BENCHMARK_ITEMS)
    assert_rows(
        flag_contaminated(make_edge_case_documents(spark, rows), benchmark), expected
    )


def test_flags_and_drops_copies_of_mostly_numeric_questions(spark):
    median_question = "Find the median of 12, 7, 3, 19, 24, 8, 15, 31, 2, 40, 11, 6."
    items = [
        (1, "What is 48 + 27 - 15?"),
        (2, "Convert 5 miles to km."),
        (3, median_question),
        (4, "17 * 23 = 391"),
    ]
    contaminated_rows = [
        (item_id, f"{generate_text(1, 20)} {text} {generate_text(2, 20)}")
        for item_id, text in items
    ]
    contaminated_rows += [(item_id, text.upper()) for item_id, text in items]
    clean_rows = [
        (5, "What is 1 + 2 - 3?"),
        (6, "Convert 9 hours to days."),
        (7, "3, 19, 24, 8, 15, 31, 2, 40"),
        (8, "?"),
    ]
    docs = documents(spark, [*contaminated_rows, *clean_rows])
    benchmark = create_df(spark, "item_id long, text string", *items, (5, "?"))
    expected = [(doc_id, True, [doc_id], 1.0, False) for doc_id, _ in contaminated_rows]
    expected += [(doc_id, False, [], 0.0, False) for doc_id, _ in clean_rows]
    assert_rows(flag_contaminated(docs, benchmark), expected)
    assert_rows(drop_contaminated(docs, benchmark).select("doc_id", "text"), clean_rows)


def test_empty_benchmark_flags_no_documents(spark):
    result = flag_contaminated(
        documents(spark, [(1, ORIGINAL_QUESTION)]),
        create_df(spark, "item_id long, text string"),
    )
    assert_rows(result, [(1, False, [], 0.0, False)])


def test_job_matches_substring_search_on_sample_documents(spark, data_dir):
    items = read_records(data_dir, BENCHMARK)
    expected = [
        (
            doc["doc_id"],
            [item["item_id"] for item in items if item["text"] in doc["text"]],
        )
        for doc in read_records(data_dir, DOCUMENTS)
    ]
    assert any(item_ids for _, item_ids in expected)
    assert_rows(
        jobs.benchmark_contamination(spark, data_dir).select("doc_id", "item_ids"),
        expected,
    )
