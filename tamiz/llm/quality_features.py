"""Document-level surface features that separate prose from low-quality text in any space-delimited language."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tamiz.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    split_words,
    utf8_bytes,
)
from tamiz.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# Character classes, each measured as a fraction of the text's bytes.
CHARACTER_CLASSES = {
    "digits": b"0123456789",
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@\\^_`{|}~",
    "line_breaks": b"\n",
}

# Word patterns, each measured as a fraction of the text's words.
WORD_PATTERNS = {
    "letterless_words": r"^\PL+$",
    "shouted_words": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "capitalised_words": r"^\p{Lu}",
    "short_words": r"^\pL{1,3}$",
    "long_words": r"^.{18}",
}

FEATURES = (
    *CHARACTER_CLASSES,
    *WORD_PATTERNS,
    "stuttered_words",
    "repeated_words",
    "repeated_word_pairs",
    "repeated_lines",
    "brevity",
)


def compute_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Each is a ratio, square-root transformed to stabilise small values."""
    data, byte_offsets = utf8_bytes(texts)
    ratios = []
    for class_bytes in CHARACTER_CLASSES.values():
        positions = np.flatnonzero(np.isin(np.arange(256), list(class_bytes))[data])
        ratios.append(
            np.diff(np.searchsorted(positions, byte_offsets))
            / np.maximum(np.diff(byte_offsets), 1)
        )

    words = split_words(texts)
    n_words = np.maximum(np.diff(words.bounds), 1)
    doc_indices = offsets_to_segment_ids(words.bounds)
    _, first_word_indices, word_ids = np.unique(
        doc_indices << 32 | words.index, return_index=True, return_inverse=True
    )
    prev_word_ids = np.concatenate([[-1], word_ids])[:-1]
    prev_word_ids[words.bounds[:-1][np.diff(words.bounds) > 0]] = -1
    first_bigram_indices = np.unique(prev_word_ids << 32 | word_ids, return_index=True)[
        1
    ]

    pattern_masks = [
        pc.match_substring_regex(words.distinct, pattern)
        for pattern in WORD_PATTERNS.values()
    ]
    flags = [
        *(mask.to_numpy(zero_copy_only=False)[words.index] for mask in pattern_masks),
        word_ids == prev_word_ids,
    ]
    flags += [
        np.bincount(indices, minlength=len(word_ids)) == 0
        for indices in (first_word_indices, first_bigram_indices)
    ]
    ratios += [
        np.diff(sizes_to_offsets(flag)[words.bounds]) / n_words for flag in flags
    ]
    return np.sqrt(
        np.column_stack(
            [*ratios, list(map(_repeated_line_share, texts.to_pylist())), 1 / n_words]
        )
    )


def _repeated_line_share(text: str) -> float:
    lines = text.split("\n")
    return (sum(map(len, lines)) - sum(map(len, set(lines)))) / max(len(text), 1)
