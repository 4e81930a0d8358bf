"""Sentence-based license detection using only native Spark expressions, with no shuffle."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.llm.corpus import let, select_texts
from tamiz.llm.license_rules import (
    CATEGORIES,
    NEGATION_PATTERN,
    LEGAL_KEYWORD_PATTERN,
    GENERIC_LICENSE_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# License texts are hard-wrapped, so a single line break is not a sentence boundary. Nor is the "v." before a version.
_SENTENCE_END = r"(?<=[.!?])(?<!\bv\.)\s+|\n[\t\r ]*\n"

# Markers in the sentence id sequence for non-legal sentences and unrecognized legal sentences, respectively.
_ORDINARY, _UNKNOWN = "-", "?"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    max_gap: int = 2,
) -> DataFrame:
    """Map normalized sentences to ids using ``sentence_patterns``, then match the id sequence against ``rules``.

    Every sentence is scanned. The patterns are also combined into one regex, so they must not use numbered
    backreferences.

    Rules are applied in order and consume the sentences they match. Up to ``max_gap`` non-legal sentences may separate
    two sentences of a rule, but unrecognized terms may not, because an added condition changes the license. "All
    rights reserved" directly before a full license text is treated as part of its copyright line.

    For each input row, returns ``doc_id``, ``licenses`` and the matched ``sentence_ids`` (both distinct and in order
    of appearance), ``n_unknown_sentences`` (sentences with unrecognized license terms) and ``category``, the most
    restrictive category among the detected licenses. If no license is detected, ``category`` is ``unknown`` when the
    text has legal sentences and ``none`` otherwise.

    Null or empty texts have no licenses, and long texts are not truncated. Identical texts produce identical results
    regardless of id, including null ids. Other columns are ignored, and empty input returns no rows.
    """

    def match_sentence_ids(normalized: Column) -> Column:
        positions = [
            F.struct(
                F.regexp_instr(normalized, F.lit(_join_patterns(pattern))),
                F.lit(sentence_id),
            )
            for sentence_id, pattern in sentence_patterns.items()
        ]
        matched_ids = F.concat_ws(
            " ",
            F.sort_array(F.filter(F.array(positions), lambda pos: pos["col1"] > 0))[
                "col2"
            ],
        )
        is_negated = normalized.rlike(NEGATION_PATTERN)
        fallback = F.when(
            normalized.rlike(GENERIC_LICENSE_PATTERN)
            | (is_negated & normalized.rlike(LEGAL_KEYWORD_PATTERN)),
            _UNKNOWN,
        )
        return let(
            matched_ids,
            lambda ids: F.when(ids == "", fallback)
            .when(is_negated, _UNKNOWN)
            .otherwise(ids),
        )

    def classify_sentence(sentence: Column) -> Column:
        legal_ids = let(
            _normalize_sentence(sentence),
            lambda normalized: F.when(
                normalized.rlike(_gate(sentence_patterns)),
                match_sentence_ids(normalized),
            ),
        )
        return F.coalesce(legal_ids, F.when(sentence.rlike(r"\p{L}"), _ORDINARY))

    def build_id_sequence(lower_text: Column) -> Column:
        joined_ids = F.concat_ws(
            " ", F.transform(F.split(lower_text, _SENTENCE_END), classify_sentence)
        )
        return F.concat(F.lit(" "), joined_ids, F.lit(" "))

    # Emit the sequence from a generator (explode) so it is evaluated once, however often it is referenced.
    sequences = select_texts(docs).select(
        "doc_id",
        F.explode(F.transform(F.array(F.lower("text")), build_id_sequence)).alias(
            "series"
        ),
    )
    tagged_sequence = F.col("series")
    for rule in rules:
        tagged_sequence = F.regexp_replace(
            tagged_sequence, _build_rule_pattern(rule, max_gap), f"<{rule.license}> "
        )
    findings = sequences.select(
        "doc_id",
        F.array_distinct(
            F.regexp_extract_all(tagged_sequence, F.lit("<(.+?)>"), 1)
        ).alias("licenses"),
        F.array_distinct(F.regexp_extract_all("series", F.lit(r"\w\S*"), 0)).alias(
            "sentence_ids"
        ),
        F.regexp_count("series", F.lit(re.escape(_UNKNOWN)))
        .cast("bigint")
        .alias("n_unknown_sentences"),
    )
    return findings.withColumn("category", _strictest_category(rules))


def _join_patterns(*patterns: str) -> str:
    return f" (?:{'|'.join(patterns)}) "


def _gate(sentence_patterns: Mapping[str, str]) -> str:
    """Combine all legal sentence patterns into a prefilter that rejects non-legal sentences in a single search."""
    return _join_patterns(
        *sentence_patterns.values(),
        GENERIC_LICENSE_PATTERN.strip(),
        NEGATION_PATTERN.strip(),
    )


def _normalize_sentence(lower_sentence: Column) -> Column:
    padded = F.concat(
        F.lit(" "),
        F.replace(lower_sentence, F.lit("licence"), F.lit("license")),
        F.lit(" "),
    )
    return F.regexp_replace(padded, r"[^\p{L}\p{N}]+", " ")


def _build_rule_pattern(rule: LicenseRule, max_gap: int) -> str:
    sentence_ids = rule.sentences.split()
    if not sentence_ids[0].startswith("under-") and len(sentence_ids) > 1:
        sentence_ids.insert(0, "rights-reserved?")
    gap = f"(?:{_ORDINARY} ){{0,{max_gap}}}"
    return "(?<= )" + "".join(
        f"(?:{gap}{re.escape(sentence_id.rstrip('?'))} ){'?' * sentence_id.endswith('?')}"
        for sentence_id in sentence_ids
    )


def _strictest_category(rules: Sequence[LicenseRule]) -> Column:
    ranks = {rule.license: CATEGORIES.index(rule.category) for rule in rules}
    rank_map = F.create_map(*(F.lit(value) for pair in ranks.items() for value in pair))
    has_legal_text = F.expr("size(sentence_ids) + n_unknown_sentences > 0")
    fallback_rank = F.when(has_legal_text, CATEGORIES.index("unknown")).otherwise(
        CATEGORIES.index("none")
    )
    max_rank = F.array_max(
        F.transform("licenses", lambda license_id: rank_map[license_id])
    )
    return F.lit(list(CATEGORIES))[F.coalesce(max_rank, fallback_rank)]
