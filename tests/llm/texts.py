"""Small test corpora. All text in this module is synthetic."""

import random
import re

from tamiz.llm.corpus import DOCUMENTS
from tamiz.sources.tables import to_ddl
from tests.support import create_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi".split()

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = (
    "label score kept id key count row host line place removed text_key hash start shift cell component component_id"
    " in_target sections spans features trusted block rank length ids series item_id value"
).split()

LONG_DOC_WORD_COUNT = 120_000


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Covers nulls, blank and very long texts, a very long word, non-Latin scripts, and duplicate rows, IDs and texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, generate_text("long", LONG_DOC_WORD_COUNT)),
    (5, "z" * 20_000),
    (6, "Ünïcödé ΟΔΟΣ 漢字 🙂 İ a b é \x00 <|endoftext|>"),
    (7, generate_text("twice", 60)),
    (7, generate_text("twice", 60)),
    (8, generate_text("one text", 60)),
    (8, generate_text("another text", 60)),
    (9, generate_text("twice", 60)),
    (None, generate_text("nameless", 60)),
    (None, None),
]


def documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples; other columns are null."""
    padded_rows = [
        (doc_id, text, None, *(source or [None]), None)
        for doc_id, text, *source in rows
    ]
    return create_df(spark, to_ddl(DOCUMENTS.columns), *padded_rows).coalesce(2)


def make_edge_case_documents(spark, rows=()):
    """Build a DataFrame from ``EDGE_CASE_ROWS`` and ``rows``, with extra columns to test for name collisions."""
    return documents(spark, [*EDGE_CASE_ROWS, *rows]).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )
