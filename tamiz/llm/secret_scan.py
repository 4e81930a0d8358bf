"""Detect and mask credentials using known regex patterns and a randomness score from two Markov models."""

import re
import string
from bisect import bisect_right
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.llm.batches import apply_text_udf
from tamiz.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# Maps each kind of secret to (regex, minimum secret length). The last capture group is the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}

ALPHABET = string.ascii_letters + string.digits + "+/_-"

# Chosen so that a rescan does not flag the mask itself.
MASK = "[SECRET]"

# Symbol 0 is start-of-string padding.
_BYTE_TO_SYMBOL = bytes(ALPHABET.find(chr(code)) + 1 for code in range(256))
_N_SYMBOLS = len(ALPHABET) + 1

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """The location of a detected secret, in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretModel:
    """Log-ratios of the random and ordinary models' transition probabilities, plus detection thresholds.

    A candidate is a maximal run of at least ``min_length`` ``ALPHABET`` characters that contains a letter. It is
    classified as random if its log-likelihood ratio is at least ``min_log_ratio`` in total and
    ``min_log_ratio_per_character`` on average.
    """

    log_ratios: np.ndarray
    min_length: int = 16
    min_log_ratio: float = 8.0
    min_log_ratio_per_character: float = 0.25

    def log_likelihood_ratio(self, value: str) -> float:
        """Return the log-likelihood ratio (random vs. identifier), in nats, of a string over ``ALPHABET``."""
        ngram_size = self.log_ratios.ndim
        symbols = np.frombuffer(
            bytes(ngram_size - 1) + value.encode().translate(_BYTE_TO_SYMBOL), np.uint8
        )
        return float(
            self.log_ratios[
                tuple(
                    symbols[offset : offset + len(value)]
                    for offset in range(ngram_size)
                )
            ].sum()
        )

    def find(self, text: str, whole_matches: bool = False) -> list[Span]:
        """Return detected spans, sorted by start offset and then in ``SECRET_PATTERNS`` order.

        A ``random`` span is reported only if pattern matches don't already cover it. An assignment's span covers its
        value, which is the part that gets masked. With ``whole_matches``, it starts at the keyword instead.
        """
        pattern_matches = [
            (kind, match)
            for kind, (pattern, min_length) in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if len(match[match.lastindex]) >= min_length
        ]
        value_spans = [
            Span(kind, *match.span(match.lastindex)) for kind, match in pattern_matches
        ]
        covered = _merge_spans(value_spans)
        spans = (
            [Span(kind, *match.span()) for kind, match in pattern_matches]
            if whole_matches
            else value_spans
        )
        for match in re.finditer(
            rf"(?<![\w+/-])([A-Za-z0-9+/_-]{{{self.min_length},}}+)={{0,2}}(?!\w)", text
        ):
            n_preceding = bisect_right(covered, [match.start(), len(text)])
            if not (
                n_preceding and match.end(1) <= covered[n_preceding - 1][1]
            ) and self._is_random(match[1]):
                spans.append(Span("random", *match.span()))
        return sorted(spans, key=lambda span: span.start)

    def _is_random(self, value: str) -> bool:
        threshold = max(
            self.min_log_ratio, self.min_log_ratio_per_character * len(value)
        )
        return (
            value.lower() != value.upper()
            and self.log_likelihood_ratio(value) >= threshold
        )


def fit_secret_model(
    samples: DataFrame, order: int = 2, backoff: float = 0.4, **thresholds: float
) -> SecretModel:
    """Train both character-level Markov models on ``value`` and ``is_random``, e.g. from ``generate_labelled_samples``.

    Each character is conditioned on the previous ``order`` (1 or 2) characters, and ``backoff`` is the interpolation
    weight of the next lower order. Transitions are counted in Spark, so this scales to any number of samples. Samples
    are deduplicated, and those with nulls or characters outside ``ALPHABET`` are dropped. With no samples, the two
    models are identical and classify nothing as random.
    """
    if order not in (1, 2):
        raise ValueError("The order must be 1 or 2")
    valid_samples = (
        samples.select("value", "is_random")
        .dropna()
        .filter(F.col("value").rlike(r"\A[A-Za-z0-9+/_-]+\z"))
    )
    padded = F.concat(F.lit(" " * order), "value")
    ngrams = F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?=(.{{{order + 1}}}))"), 1)
    ).alias("gram")
    counts = np.zeros((2, *[_N_SYMBOLS] * (order + 1)))
    ngram_counts = (
        valid_samples.distinct()
        .select("is_random", ngrams)
        .groupBy("is_random", "gram")
        .count()
        .toArrow()
    )
    symbols = np.frombuffer(
        "".join(ngram_counts["gram"].to_pylist()).encode().translate(_BYTE_TO_SYMBOL),
        np.uint8,
    )
    counts[
        ngram_counts["is_random"].to_numpy().astype(int),
        *symbols.reshape(-1, order + 1).T,
    ] = ngram_counts["count"].to_numpy()
    ordinary_log_probs, random_log_probs = (
        np.log(_interpolate_probabilities(class_counts, backoff))
        for class_counts in counts
    )
    return SecretModel(
        (random_log_probs - ordinary_log_probs).astype(np.float32), **thresholds
    )


def scan_secrets(
    docs: DataFrame, model: SecretModel, whole_matches: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of (kind, start, end) from ``SecretModel.find``, for every row.

    Null and empty texts have no spans, and long texts are not truncated. Identical texts produce identical spans
    regardless of id, including null ids. Other columns are ignored, and empty input returns no rows. Does not shuffle.
    """
    spans = apply_text_udf(
        lambda texts: pa.array(
            [model.find(text, whole_matches) for text in texts.to_pylist()], _SPANS_TYPE
        ),
        "array<struct<kind: string, start: bigint, end: bigint>>",
    )
    return docs.select(F.col("doc_id").cast("bigint"), spans.alias("spans"))


def mask_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Replace detected secrets with ``MASK``, merging overlapping spans, and update ``n_chars`` if it is present.

    All rows and columns are preserved. Texts without secrets, including nulls, are unchanged.
    """

    def mask_text(text: str) -> str | None:
        offsets = [
            0,
            *(offset for span in _merge_spans(model.find(text)) for offset in span),
            len(text),
        ]
        return (
            MASK.join(
                text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
            )
            if len(offsets) > 2
            else None
        )

    masked_text = apply_text_udf(
        lambda texts: pa.array(map(mask_text, texts.to_pylist()), pa.string()), "string"
    )
    updates = {"text": masked_text, "n_chars": F.length(masked_text)}
    return docs.withColumns(
        {
            name: F.coalesce(column, name)
            for name, column in updates.items()
            if name in docs.columns
        }
    )


def _interpolate_probabilities(counts: np.ndarray, backoff: float) -> np.ndarray:
    lower_order = (
        _interpolate_probabilities(counts.sum(axis=0), backoff)
        if counts.ndim > 1
        else np.full(len(counts), 1 / len(counts))
    )
    totals = counts.sum(axis=-1, keepdims=True)
    return np.where(
        totals > 0,
        (1 - backoff) * counts / np.maximum(totals, 1) + backoff * lower_order,
        lower_order,
    )


def _merge_spans(spans: list[Span]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(span[1:] for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
