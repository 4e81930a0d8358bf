"""Token counts per section or field, computed by tokenizing the whole document once.

Tokenizing sections separately would change the tokens at their boundaries, so the counts would not sum to the
document total.
"""

import base64
import re
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.llm.batches import (
    WorkerBroadcast,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    split_batches,
    utf8_bytes,
)
from tamiz.llm.corpus import CLEAN_TEXT_EXPR, select_texts
from tamiz.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# The published pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ATTRIBUTION_RULES = ("largest_overlap", "first", "last")

# The regex engine fails on a million consecutive whitespace characters, so runs longer than this are split.
_MAX_WHITESPACE_RUN = 500_000
_LONG_WHITESPACE_PATTERN = re.compile(rf"(?<!\s)\s{{{_MAX_WHITESPACE_RUN},}}")

_COUNTS_SCHEMA = "doc_id long, section long, name string, start long, end long, n_tokens long, n_crossing long, doc_tokens long"


class SpanEncoder:
    """Tokenizes text with a byte-level BPE rank file and computes each token's character span."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN) -> None:
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._pattern = pattern

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end as code point offsets into the concatenated texts.

        If a token covers only part of a multi-byte character, its span includes the whole character.
        """
        ids = [
            self._encoding.encode_to_numpy(chunk, disallowed_special=())
            for chunk in _split_long_whitespace(texts.to_pylist())
        ]
        byte_offsets = sizes_to_offsets(self._token_bytes[np.concatenate(ids)])
        cumulative_chars = np.cumsum(utf8_bytes(texts)[0] & 0xC0 != 0x80)
        return (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=self._pattern,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        sizes = np.zeros(max(self._ranks.values()) + 1, np.int32)
        sizes[list(self._ranks.values())] = list(map(len, self._ranks))
        return sizes


def line_sections() -> Column:
    """Build one section per line of ``text``, including its line break."""
    lines = F.split(F.expr(CLEAN_TEXT_EXPR), "\n")
    return F.transform(lines, lambda line: F.struct(F.lit("line"), F.length(line) + 1))


def concat_fields(
    records: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate the non-null fields and return ``doc_id``, ``text`` and ``sections``.

    Each field's section includes its trailing separator.
    """
    values = [records[field].cast("string") for field in fields]
    sections = [
        F.struct(F.lit(field), F.length(value) + len(separator))
        for field, value in zip(fields, values)
    ]
    return records.select(
        "doc_id",
        F.concat_ws(separator, *values).alias("text"),
        F.array(sections).alias("sections"),
    )


def count_tokens(
    docs: DataFrame, ranks_path: str, sections: Column, rule: str = "largest_overlap"
) -> DataFrame:
    """Tokenize each document once and attribute every token to exactly one of its sections, without a shuffle.

    ``sections`` is an array of (name, length in code points), in text order. Sections are clipped to the text, and any
    remaining text forms a trailing unnamed section. Token spans are joined to the sections they overlap. If a token
    overlaps several, ``rule`` selects the one with the ``largest_overlap`` (ties go to the earliest), the ``first`` or
    the ``last``.

    Returns one row per section: ``doc_id``, ``section`` (zero-based), ``name``, ``start``, ``end`` (exclusive),
    ``n_tokens``, ``n_crossing`` (assigned tokens that cross a section boundary) and ``doc_tokens`` (document total).

    Null text is treated as empty, and a null or negative length as 0. A document without sections gets only the unnamed
    section. Long texts are not truncated. Every row is counted, including duplicates and rows with a null id. Other
    columns are ignored, and empty input returns no rows.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule must be one of: {', '.join(ATTRIBUTION_RULES)}")
    input_sections = F.coalesce(
        sections.cast("array<struct<name: string, length: bigint>>"), F.array()
    )
    remainder = F.struct(
        F.lit(None).cast("string").alias("name"), F.lit(1 << 31).alias("length")
    )
    sections_df = select_texts(
        docs, F.concat(input_sections, F.array(remainder)).alias("sections")
    )
    encoder = WorkerBroadcast(docs.sparkSession, SpanEncoder(ranks_path))
    return sections_df.mapInArrow(
        partial(_count_section_tokens, encoder=encoder, rule=rule), _COUNTS_SCHEMA
    )


def assign_tokens_to_sections(
    token_starts: np.ndarray, token_ends: np.ndarray, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Assign token spans to the contiguous sections delimited by ``bounds``.

    Returns each token's section index and the indices of tokens that cross a section boundary.
    """
    assigned = np.searchsorted(bounds, token_starts, "right") - 1
    crossing = np.flatnonzero(token_ends > bounds[assigned + 1])
    n_overlaps = np.searchsorted(bounds, token_ends[crossing]) - assigned[crossing]
    token = np.repeat(crossing, n_overlaps)
    section = concat_ranges(assigned[crossing], n_overlaps)
    overlap = np.minimum(token_ends[token], bounds[section + 1]) - np.maximum(
        token_starts[token], bounds[section]
    )
    sort_key = {"largest_overlap": -overlap, "first": section, "last": -section}[rule]
    assigned[crossing] = section[
        np.lexsort([section, sort_key, token])[sizes_to_offsets(n_overlaps)[:-1]]
    ]
    return assigned, crossing


def _count_section_tokens(
    batches: Iterator[pa.RecordBatch], encoder: WorkerBroadcast, rule: str
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sections = batch["sections"].flatten()
        list_offsets = sizes_to_offsets(batch["sections"].value_lengths().to_numpy())
        doc_idx = offsets_to_segment_ids(list_offsets)
        text_bounds = sizes_to_offsets(pc.utf8_length(batch["text"]).to_numpy())
        raw_starts = sizes_to_offsets(
            sections.field("length").fill_null(0).to_numpy().clip(0, 1 << 31)
        )[:-1]
        starts = np.minimum(
            raw_starts - raw_starts[list_offsets[doc_idx]],
            np.diff(text_bounds)[doc_idx],
        )
        bounds = np.append(text_bounds[doc_idx] + starts, text_bounds[-1])

        assigned, crossing = assign_tokens_to_sections(
            *encoder.value.spans(batch["text"]), bounds, rule
        )
        n_tokens = np.bincount(assigned, minlength=len(starts))
        section_idx = np.arange(len(starts)) - list_offsets[doc_idx]
        counts = {
            "doc_id": batch["doc_id"].take(doc_idx),
            "section": section_idx,
            "name": sections.field("name"),
            "start": starts,
            "end": starts + np.diff(bounds),
            "n_tokens": n_tokens,
            "n_crossing": np.bincount(assigned[crossing], minlength=len(starts)),
            "doc_tokens": np.add.reduceat(n_tokens, list_offsets[:-1])[doc_idx],
        }
        is_unused_remainder = (
            (section_idx > 0)
            & (section_idx == np.diff(list_offsets)[doc_idx] - 1)
            & (np.diff(bounds) == 0)
        )
        yield pa.record_batch(counts).filter(pa.array(~is_unused_remainder))


def _split_long_whitespace(texts: list[str]) -> Iterator[str]:
    for text in texts:
        matches = (
            _LONG_WHITESPACE_PATTERN.finditer(text)
            if len(text) > _MAX_WHITESPACE_RUN
            else ()
        )
        split_points = [
            pos
            for match in matches
            for pos in range(
                match.start() + _MAX_WHITESPACE_RUN, match.end(), _MAX_WHITESPACE_RUN
            )
        ]
        yield from (
            text[start:end] for start, end in pairwise([0, *split_points, len(text)])
        )
