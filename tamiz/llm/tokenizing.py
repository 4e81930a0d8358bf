"""Encode text as token ids using public tokenizer files, which are read once and sent to the executors."""

import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tamiz.llm.batches import WordBatch, sizes_to_offsets, concat_ranges, split_words
from tamiz.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# Ids are stored as little-endian unsigned 32-bit integers.
ID_BYTES = 4

# Dimensions of the per-worker cache of recent words, keyed by 64-bit hash (43 MB).
_SLOTS, _IDS_PER_SLOT = 1 << 20, 8

# Uncached words are encoded in batches of this size, joined into one string with a rare separator.
_WORDS_PER_CALL, _DIVIDER = 64, "~"

_PROBE_TEXT = " Two  words,\tthen\n\nthey're 42\r\ncafés.\x0b(End)\x0c "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def packed_ids(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian uint32 values."""
    return pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes texts with a ``tokenizers`` file, without adding special tokens.

    If the tokenizer drops whitespace, a text's ids are the concatenation of its words' ids. Each distinct word is then
    encoded once, which is several times faster and uses little memory even for very long texts.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text."""
        if not self._drops_white_space:
            return self._encode_each(texts.to_pylist())
        words = split_words(texts)
        id_buffer, starts, sizes = self._encode_words(words)
        ids = id_buffer[concat_ranges(starts[words.index], sizes[words.index])]
        offsets = sizes_to_offsets(sizes[words.index])
        return [
            ids[start:end].tobytes()
            for start, end in pairwise(offsets[words.bounds].tolist())
        ]

    @cached_property
    def _remembered(self) -> np.ndarray:
        return np.zeros(
            _SLOTS,
            [("hash", np.uint64), ("size", np.uint8), ("ids", "<u4", _IDS_PER_SLOT)],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        return self._encode_each([_PROBE_TEXT])[0] == b"".join(
            self._encode_each(_PROBE_TEXT.split())
        )

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        return [
            packed_ids(encoding.ids)
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Encode words as one joined string, which halves the cost.

        Falls back to encoding each word separately if the separator's ids also occur among the words' ids.
        """
        joined_ids, separator_ids = self._encode_each(
            [f" {_DIVIDER} ".join(words), _DIVIDER]
        )
        parts = joined_ids.split(separator_ids) if separator_ids else []
        is_valid_split = len(parts) == len(words) and not any(
            len(part) % ID_BYTES for part in parts
        )
        return parts if is_valid_split else self._encode_each(words)

    def _encode_words(
        self, words: WordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat buffer of token ids, plus each distinct word's start offset and token count."""
        hashes = words.hashes()
        entries = self._remembered[hashes % _SLOTS]
        misses = np.flatnonzero(entries["hash"] != hashes)
        uncached_words = (
            words.distinct.take(misses).to_numpy(zero_copy_only=False).tolist()
        )
        batches = (
            uncached_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        new_ids = [ids for batch in batches for ids in self._encode_together(batch)]

        id_buffer = np.frombuffer(b"".join([entries["ids"].tobytes(), *new_ids]), "<u4")
        starts = _IDS_PER_SLOT * np.arange(len(entries))
        sizes = entries["size"].astype(np.int64)
        sizes[misses] = [len(ids) // ID_BYTES for ids in new_ids]
        starts[misses] = entries["ids"].size + sizes_to_offsets(sizes[misses])[:-1]

        cacheable = misses[sizes[misses] <= _IDS_PER_SLOT]
        entries["hash"][cacheable], entries["size"][cacheable] = (
            hashes[cacheable],
            sizes[cacheable],
        )
        entries["ids"][cacheable] = id_buffer.take(
            starts[cacheable, None] + np.arange(_IDS_PER_SLOT), mode="clip"
        )
        self._remembered[hashes[cacheable] % _SLOTS] = entries[cacheable]
        return id_buffer, starts, sizes
