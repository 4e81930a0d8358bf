"""Array helpers for tasks that process Arrow batches of text."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tamiz.llm.corpus import CLEAN_TEXT_EXPR, configure_arrow_batch_size
from tamiz.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# Bytes of text processed per chunk. The intermediate arrays are roughly ten times larger.
MAX_CHUNK_BYTES = 1 << 20


class WorkerBroadcast:
    """Broadcast an object of bounded size along with its code. Each Python worker caches its copy across tasks."""

    def __init__(self, spark: SparkSession, value: Any) -> None:
        self._box = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    @property
    def value(self) -> Any:
        """The process-local copy, deserialized on first access."""
        cache = self._box.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["pickled"])
        return cache["value"]


class WordBatch(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text ``i`` is ``distinct[index[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(non_empty).dictionary_encode()
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(non_empty)[offsets - offsets[0]],
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat byte view of the strings and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each ``(start, size)`` pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def chunk_slices(texts: pa.Array, chunk_bytes: int = MAX_CHUNK_BYTES) -> list[slice]:
    """Return slices that group texts into chunks of about ``chunk_bytes``. A single text is never split."""
    chunk_ids = (
        sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1] // chunk_bytes
    )
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to limit memory use per task."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch["text"], chunk_bytes)
    )


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in chunks of complete texts."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_slices(texts) or [slice(0)]]
        )

    configure_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)(F.expr(CLEAN_TEXT_EXPR))
