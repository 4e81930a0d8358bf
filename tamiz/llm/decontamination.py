"""Benchmark contamination detection, including items whose numbers, names or units were changed."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.llm.corpus import DOCUMENT_KEY, CLEAN_TEXT_EXPR, select_keyed_texts, let
from tamiz.operators.joins import broadcast_if_small, skew_aware_join
from tamiz.runtime import checkpoint, scratch_tables

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Matches a word, a number with its separators, or a unit symbol. Everything else is a delimiter.
TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,8}|[$€£¥%°]"

# Numbers written as English words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, currency and proportion. UNIT_WORDS also match with a plural "s".
UNIT_SYMBOLS = "mm cm m km ft feet foot inch inches mg g kg lb lbs oz ml l mph kph $ € £ ¥ usd eur % ° percent".split()
UNIT_WORDS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile gram kilogram ounce pound ton
    milliliter millilitre liter litre cup gallon second minute hour day week month year cent dollar euro degree
""".split()

# Common first words of English sentences and questions. They are not treated as names even when capitalised.
SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can did do does during each every find for from given he her
    his how if in is it let of on she so suppose that the their then there these they this to was we what when where
    which while who why will with you
""".split()

_ALIGNMENT_KEY = [*DOCUMENT_KEY, "item_id", "n_tokens", "form", "shift"]


def tokens(text: Column) -> Column:
    """Tokenize a text into words, numbers and unit symbols."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def build_template(token_array: Column) -> Column:
    """Replace numbers, units and capitalised words with placeholders, and lowercase the remaining tokens."""
    units = [*UNIT_SYMBOLS, *UNIT_WORDS, *(f"{word}s" for word in UNIT_WORDS)]

    def normalize_token(token: Column, lower_token: Column) -> Column:
        return (
            F.when(
                ((token >= "0") & (token < ":")) | lower_token.isin(NUMBER_WORDS),
                NUMBER,
            )
            .when(lower_token.isin(units), UNIT)
            .when(
                (token != lower_token)
                & ~lower_token.isin(SENTENCE_STARTERS)
                & (token != F.upper(token)),
                NAME,
            )
            .otherwise(lower_token)
        )

    return let(
        token_array,
        lambda arr: F.zip_with(arr, _lowercase_tokens(arr), normalize_token),
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_literals: int = 3,
    min_consistency: float = 0.8,
    min_tokens: int = 13,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Find full or partial matches of benchmark items in each document, either verbatim or with substituted values.

    Each sliding window of ``window`` tokens in a document's template is hashed and joined to an index of the items'
    windows, built from both their original and lowercased text. An item shorter than ``window`` is a single window.
    A template window with fewer than ``min_literals`` non-placeholder tokens would match unrelated text, so it is
    matched verbatim on its lowercased tokens instead. Both match types count equally, so an exact copy of an item
    always has full coverage.

    Windows that match at the same relative offset form an alignment. An alignment counts only if its placeholder slots
    are substituted consistently, meaning that a value repeated in the item maps to the same replacement: the ratio of
    distinct item values to distinct (value, replacement) pairs must be at least ``min_consistency``. A document matches
    an item if these alignments cover at least ``min_tokens`` of the item's tokens or a ``min_coverage`` share of them.

    Returns ``doc_id``, ``text_key``, ``item_id``, ``coverage`` and ``n_changed_slots``. The index is broadcast only if
    its measured size is small enough.
    """
    keyed_docs = select_keyed_texts(docs)
    with scratch_tables(docs.sparkSession) as materialize:
        index = materialize(_build_benchmark_windows(benchmark, window, min_literals))
        shapes = index.select("verbatim", "width").distinct().collect() or [
            (False, window)
        ]
        hashes = let(
            tokens(F.col("text")),
            lambda token_array: _window_hashes_by_shape(token_array, shapes),
        )
        windows = keyed_docs.select(*DOCUMENT_KEY, F.explode(hashes).alias("hashes"))
        windows = windows.select(
            *DOCUMENT_KEY, F.posexplode("hashes").alias("doc_start", "hash")
        )
        hits = windows.join(broadcast_if_small(index), "hash").withColumn(
            "shift", F.expr("doc_start - start")
        )
        matched_slots = hits.select(*_ALIGNMENT_KEY, F.inline("slots")).distinct()
        matched_slots = materialize(
            matched_slots.withColumn("doc_place", F.expr("place + shift"))
        )

        candidate_keys = broadcast_if_small(
            materialize(matched_slots.select(*DOCUMENT_KEY).distinct())
        )
        doc_values = skew_aware_join(
            keyed_docs, candidate_keys, DOCUMENT_KEY, "left_semi", nulls_match=True
        )
        doc_values = doc_values.select(
            *DOCUMENT_KEY,
            F.posexplode(_extract_placeholder_values(F.col("text"))).alias(
                "doc_place", "filler"
            ),
        )
        filled_slots = skew_aware_join(
            matched_slots,
            doc_values.dropna(subset="filler"),
            [*DOCUMENT_KEY, "doc_place"],
            nulls_match=True,
        )

        alignments = filled_slots.groupBy(*_ALIGNMENT_KEY).agg(
            F.expr("sort_array(collect_set(place)) AS places"),
            F.expr("size(collect_set(value)) AS n_values"),
            F.expr("size(collect_set(value || ' ' || filler)) AS n_pairs"),
            F.expr("count_if(value != filler) AS n_changed"),
        )
        consistent_alignments = alignments.filter(
            F.col("n_values") >= min_consistency * F.col("n_pairs")
        )
        item_coverage = consistent_alignments.groupBy(
            *DOCUMENT_KEY, "item_id", "n_tokens"
        ).agg(
            F.expr("size(array_distinct(flatten(collect_set(places)))) AS n_covered"),
            F.max("n_changed").alias("n_changed_slots"),
        )
        item_coverage = item_coverage.withColumn(
            "coverage", F.expr("n_covered / n_tokens")
        )
        matches = item_coverage.filter(
            (F.col("n_covered") >= min_tokens) | (F.col("coverage") >= min_coverage)
        )
        return checkpoint(
            matches.select(*DOCUMENT_KEY, "item_id", "coverage", "n_changed_slots")
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: Any
) -> DataFrame:
    """Aggregate the results of ``find_benchmark_matches`` for each input row.

    Returns ``doc_id``, ``contaminated``, the sorted ``item_ids``, the maximum item ``coverage``, and
    ``reparameterised``, which is true if any item appears with different numbers, names or units.

    Null and blank texts in either table never match, and long texts are not truncated. Duplicate rows are preserved,
    and rows with null or duplicate ids are evaluated on their own text. Other columns are ignored. Empty ``docs``
    returns no rows, and an empty ``benchmark`` marks every document as uncontaminated.
    """
    summary = (
        find_benchmark_matches(docs, benchmark, **options)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            F.max("n_changed_slots").alias("n_changed_slots"),
        )
    )
    summary = broadcast_if_small(checkpoint(summary))
    return skew_aware_join(
        select_keyed_texts(docs), summary, DOCUMENT_KEY, nulls_match=True
    ).selectExpr(
        "doc_id",
        "coverage IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(coverage, 0D) AS coverage",
        "coalesce(n_changed_slots > 0, false) AS reparameterised",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: Any
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all input columns."""
    contaminated_keys = broadcast_if_small(
        find_benchmark_matches(docs, benchmark, **options)
        .select(*DOCUMENT_KEY)
        .toDF("id", "key")
    )
    join_condition = [
        docs["doc_id"].eqNullSafe(contaminated_keys["id"]),
        F.xxhash64(docs["text"]) == contaminated_keys["key"],
    ]
    return docs.join(contaminated_keys, join_condition, "left_anti")


def _lowercase_tokens(token_array: Column) -> Column:
    return F.transform(token_array, lambda token: F.lower(token))


def _window_hashes_by_shape(
    token_array: Column, shapes: Sequence[tuple[bool, int]]
) -> Column:
    """Return one array of window hashes for each ``(verbatim, width)`` pair in the index."""

    def hash_for_match_type(verbatim: bool) -> Column:
        widths = [width for is_verbatim, width in shapes if is_verbatim == verbatim]
        normalized_tokens = (
            _lowercase_tokens(token_array) if verbatim else build_template(token_array)
        )
        return let(
            normalized_tokens,
            lambda arr: F.array(
                *(_hash_windows(arr, verbatim, width) for width in widths)
            ),
        )

    return F.concat(
        *map(hash_for_match_type, sorted({is_verbatim for is_verbatim, _ in shapes}))
    )


def _hash_windows(token_array: Column, verbatim: bool, width: int) -> Column:
    def hash_window(start: Column) -> Column:
        return F.xxhash64(
            F.lit(verbatim),
            *(F.get(token_array, start + offset) for offset in range(width)),
        )

    last_start = F.size(token_array) - width
    return F.when(
        last_start >= 0, F.transform(F.sequence(F.lit(0), last_start), hash_window)
    )


def _extract_placeholder_values(text: Column) -> Column:
    """Return an array with the lowercased token at each placeholder position and null elsewhere."""

    def extract_value(token: Column, template_token: Column) -> Column:
        return F.when(template_token.isin(NUMBER, NAME, UNIT), F.lower(token))

    return let(
        tokens(text),
        lambda token_array: F.zip_with(
            token_array, build_template(token_array), extract_value
        ),
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, min_literals: int
) -> DataFrame:
    variants = benchmark.selectExpr(
        "item_id",
        f"explode(array({CLEAN_TEXT_EXPR}, lower({CLEAN_TEXT_EXPR}))) AS text",
    ).distinct()
    text = F.col("text")
    slots = F.transform(
        _extract_placeholder_values(text),
        lambda value, pos: F.struct(pos.alias("place"), value.alias("value")),
    )
    token_cols = build_template(tokens(text)).alias("canonical"), _lowercase_tokens(
        tokens(text)
    ).alias("lowered")
    parsed = F.inline(F.array(F.struct(*token_cols, slots.alias("places"))))
    slice_aliases = {"canonical": "pattern", "lowered": "words", "places": "slots"}
    slice_exprs = ", ".join(
        f"slice({col_name}, start + 1, width) AS {alias}"
        for col_name, alias in slice_aliases.items()
    )
    return (
        variants.select("item_id", F.xxhash64(text).alias("form"), parsed)
        .selectExpr(
            "*",
            "size(canonical) AS n_tokens",
            f"least(size(canonical), {window}) AS width",
        )
        .filter("n_tokens > 0")
        .selectExpr(
            "*",
            f"inline(transform(sequence(0, n_tokens - width), start -> (start AS start, {slice_exprs})))",
        )
        .selectExpr(
            "*",
            f"size(filter(slots, slot -> slot.value IS NULL)) < {max(min_literals, 1)} AS verbatim",
        )
        .selectExpr("*", "xxhash64(verbatim, if(verbatim, words, pattern)) AS hash")
        .drop(*slice_aliases, "pattern", "words")
    )
