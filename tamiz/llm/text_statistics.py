"""Per-document word, symbol and repetition counts, as Spark expressions that need no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tamiz.llm.corpus import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

_WINDOW_WORDS = 3


def text_statistics(text: Column) -> Column:
    """Return an expression that expands into five bigint columns, all 0 for null or blank text.

    - ``n_words``: number of words, delimited by ASCII whitespace.
    - ``word_chars``: total code points in those words.
    - ``n_symbols``: occurrences of ``# * $ % & | < >``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated word trigram, including its first occurrence.

    Runs in O(n log n) time for n words, regardless of how repetitive the text is.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_stats(words: Column) -> Column:
        columns = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines,
                lambda non_blank: F.size(non_blank)
                - F.size(F.array_distinct(non_blank)),
            ),
            "n_repeat_words": F.when(
                F.size(words) > _WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(column.cast("bigint").alias(name) for name, column in columns.items())
        )

    return F.inline(
        F.transform(
            F.array(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)), build_stats
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Each n-gram's hash and start index are packed into one long for sorting. Only n-grams that share a hash are
    materialized as strings and compared exactly.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    hashed = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start
    )
    candidates = _keep_duplicate_keys(hashed, lambda packed: F.shiftright(packed, 32))
    repeats = _keep_duplicate_keys(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    positions = F.transform(
        repeats,
        lambda ngram: F.sequence(ngram["start"], ngram["start"] + (_WINDOW_WORDS - 1)),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _keep_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda x, i: key(x).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            ),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)
