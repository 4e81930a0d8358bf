"""Data selection by cross-entropy difference (Moore and Lewis, 2010), using n-gram counts from the full corpus.

The vocabulary and counts grow with the corpus, so both are sharded rather than capped, collected or broadcast.
Documents are encoded in blocks, and each block makes two rounds of shard lookups: first to map its distinct words to
vocabulary ids, then to fetch the global counts of its distinct n-grams. Each request includes the block's partial
counts for the shards to aggregate, so a frequent word or n-gram is shuffled only once per block.

Each block range-partitions its keys with a bounded fan-out. If there are more shards than ranges, intermediate stages
merge salted groups of requests and split them into finer ranges, so the number of requests scales with corpus size
rather than with blocks times shards.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.llm.batches import offsets_to_segment_ids, split_batches, split_words
from tamiz.llm.corpus import select_texts
from tamiz.operators.joins import lookup
from tamiz.runtime import checkpoint, scratch_tables, pickle_module_by_value

pickle_module_by_value(__name__)

# Token ids. 0 is reserved for "no token", so n-grams of different orders have distinct keys.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3

_BLOCK_BYTES = 4 << 20
_FAN_OUT = 1024
_HASH_SPACE_SIZE = 1 << 64
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Each block stores its sorted word hashes. ``tokens`` holds 1-based indices into them, with 0 ending each document.
_BLOCK_SCHEMA = """block long, n_tokens long, doc_ids array<long>, in_target array<boolean>, tokens binary,
    word_gaps binary, target_counts binary"""
_REQUEST_SCHEMA = "shard long, block long, gaps binary, counts binary"
_RESPONSE_SCHEMA = "shard long, block long, answer binary"
_SCORE_SCHEMA = "doc_id long, in_target boolean, n_tokens long, target_loss double, background_loss double"


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    min_count: int = 2,
    backoff: float = 0.4,
    shard_tokens: int = 1_000_000,
) -> DataFrame:
    """Score documents by the cross-entropy difference between a target model and a full-corpus background model.

    ``target_ids`` contains the ``doc_id`` of each target document. Text is split on ASCII whitespace, and both models
    share an uncapped vocabulary of words that occur at least ``min_count`` times in the target set. Out-of-vocabulary
    words map to a single unknown token. A boundary token ends each document and is the context for its first word.
    Both models use the same ``order`` and interpolate with the next lower order using weight ``backoff``, down to the
    uniform distribution. Scoring is leave-one-out: a document's own counts are excluded, so membership in the target
    set gives it no advantage.

    Returns ``doc_id``, ``in_target``, ``n_tokens``, ``target_loss`` and ``background_loss`` (in bits per token), and
    their difference, ``score``. Lower scores are closer to the target. ``shard_tokens`` controls the shard size.

    Null or blank text is encoded as just the boundary token, and long text is never truncated. Every row is counted
    and scored, including duplicates; rows with a null id are never in the target set. If the target set is empty, all
    words are unknown. Other columns are ignored, and empty input produces empty output.
    """
    if order < 1:
        raise ValueError("The order must be 1 or more")
    flagged_docs = lookup(
        select_texts(docs),
        target_ids.selectExpr("doc_id", "true AS in_target").distinct(),
        ["doc_id"],
    )
    with scratch_tables(docs.sparkSession) as materialize:
        encoded = materialize(
            flagged_docs.fillna({"in_target": False}).mapInArrow(
                _encode_blocks, _BLOCK_SCHEMA
            )
        )
        n_shards = math.ceil(
            (encoded.agg(F.sum("n_tokens")).first()[0] or 1) / shard_tokens
        )
        requests, merge_inputs = _route_requests_to_shards(
            _build_word_requests(encoded, n_shards), _HASH_SPACE_SIZE, n_shards
        )
        vocab_responses = materialize(_assign_token_ids(requests, n_shards, min_count))
        vocab_sizes = (
            vocab_responses.select("shard", "n_words")
            .distinct()
            .agg(F.sum("n_words"), F.max("n_words"))
            .first()
        )
        models = _NgramModels(
            *(size or 0 for size in vocab_sizes), n_shards, order, backoff
        )

        # Block ids are unique, so the join key is not skewed, and scoring can reuse the join's partitioning.
        ids_in_shard_order = F.expr(
            "sort_array(collect_list(struct(shard, answer))).answer AS word_ids"
        )
        word_ids = (
            _route_responses_to_blocks(vocab_responses, merge_inputs)
            .groupBy("block")
            .agg(ids_in_shard_order)
        )
        blocks = encoded.drop("word_gaps", "target_counts").join(
            word_ids, "block", "left"
        )
        requests, merge_inputs = _route_requests_to_shards(
            blocks.mapInArrow(models.request, _REQUEST_SCHEMA), models.n_keys, n_shards
        )
        count_responses = _route_responses_to_blocks(
            requests.groupBy("shard").applyInArrow(_sum_ngram_counts, _RESPONSE_SCHEMA),
            merge_inputs,
        )
        cogrouped = blocks.groupBy("block").cogroup(count_responses.groupBy("block"))
        losses = checkpoint(
            cogrouped.applyInArrow(
                lambda block, totals: models.score(block, totals), _SCORE_SCHEMA
            )
        )
    return losses.withColumn("score", F.expr("target_loss - background_loss"))


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_single_row_list(values: pa.Array | np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    for batch_index, batch in enumerate(split_batches(batches, _BLOCK_BYTES)):
        words = split_words(batch["text"])
        hashes, word_indices = np.unique(words.hashes(), return_inverse=True)
        word_indices = word_indices.astype(np.uint32)[words.index]
        tokens = np.insert(word_indices + 1, words.bounds[1:], 0)
        in_target = np.repeat(
            batch["in_target"].to_numpy(zero_copy_only=False), np.diff(words.bounds)
        )
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << 32 | batch_index],
                "n_tokens": [len(tokens)],
                "doc_ids": to_single_row_list(batch["doc_id"]),
                "in_target": to_single_row_list(batch["in_target"]),
                "tokens": [_compress_array(tokens)],
                "word_gaps": [_delta_encode(hashes)],
                "target_counts": [
                    _compress_array(
                        np.bincount(word_indices[in_target], minlength=len(hashes))
                    )
                ],
            }
        )


def _build_word_requests(blocks: DataFrame, n_shards: int) -> DataFrame:
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            hashes = _decompress_array(block["word_gaps"], np.uint64).cumsum()
            counts = _decompress_array(block["target_counts"], np.int64)
            if len(hashes):
                yield _partition_by_shard(
                    block["block"],
                    hashes,
                    counts,
                    _HASH_SPACE_SIZE / min(n_shards, _FAN_OUT),
                )

    return blocks.select("block", "word_gaps", "target_counts").mapInArrow(
        build_requests, _REQUEST_SCHEMA
    )


def _assign_token_ids(requests: DataFrame, n_shards: int, min_count: int) -> DataFrame:
    """Assign token ids to the requested words and return them with each shard's vocabulary size."""

    def assign_ids(shard_requests: pa.Table) -> pa.Table:
        _, totals, key_indices = _aggregate_requests(shard_requests)
        in_vocab = totals[:, 0] >= min_count
        ids = np.where(
            in_vocab,
            _FIRST_WORD
            + (in_vocab.cumsum() - 1) * n_shards
            + shard_requests["shard"][0].as_py(),
            _UNKNOWN,
        )
        return _build_responses(shard_requests, key_indices, ids).append_column(
            "n_words", [np.full(len(shard_requests), in_vocab.sum())]
        )

    return requests.groupBy("shard").applyInArrow(
        assign_ids, f"{_RESPONSE_SCHEMA}, n_words long"
    )


def _route_requests_to_shards(
    requests: DataFrame, n_keys: int, n_shards: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Merge and repartition requests until each key range maps to one shard.

    Also returns the input of each merge stage, for use by ``_route_responses_to_blocks``.
    """
    merge_inputs, n_ranges = [], _FAN_OUT
    while n_ranges < n_shards:
        n_salts = math.ceil(n_shards / n_ranges)
        n_ranges = min(n_ranges * _FAN_OUT, n_shards)
        merge_inputs.append(
            requests.withColumn(
                "relay", F.expr(f"shard * {n_salts} + pmod(xxhash64(block), {n_salts})")
            )
        )
        requests = _merge_requests(merge_inputs[-1], n_keys / n_ranges)
    return requests, merge_inputs


def _merge_requests(salted_requests: DataFrame, keys_per_shard: float) -> DataFrame:
    """Merge the requests in each salted group and repartition them, using the ``relay`` key as the block id."""

    def merge_group(group_requests: pa.Table) -> pa.Table:
        keys, totals, _ = _aggregate_requests(group_requests)
        return pa.Table.from_batches(
            [
                _partition_by_shard(
                    group_requests["relay"][0].as_py(), keys, totals, keys_per_shard
                )
            ]
        )

    return salted_requests.groupBy("relay").applyInArrow(merge_group, _REQUEST_SCHEMA)


def _route_responses_to_blocks(
    responses: DataFrame, merge_inputs: Sequence[DataFrame]
) -> DataFrame:
    """Split the responses to merged requests into one response per original request."""

    def split_responses(
        group_requests: pa.Table, group_responses: pa.Table
    ) -> pa.Table:
        keys, _, key_indices = _aggregate_requests(group_requests)
        return _build_responses(
            group_requests,
            key_indices,
            _decompress_and_concat(group_responses.sort_by("shard")["answer"]).reshape(
                len(keys), -1
            ),
        )

    for salted_requests in reversed(merge_inputs):
        responses = (
            salted_requests.groupBy("relay")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(split_responses, _RESPONSE_SCHEMA)
        )
    return responses


def _partition_by_shard(
    block: int, keys: np.ndarray, counts: np.ndarray, keys_per_shard: float
) -> pa.RecordBatch:
    """Range-partition a block's sorted keys and their counts into per-shard requests."""
    shards = (keys / keys_per_shard).astype(np.int64)
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    shard_slices = [slice(start, end) for start, end in pairwise([*starts, len(keys)])]
    return pa.record_batch(
        {
            "shard": shards[starts],
            "block": np.full(len(shard_slices), block),
            "gaps": [_delta_encode(keys[shard_slice]) for shard_slice in shard_slices],
            "counts": [
                _compress_array(counts[shard_slice]) for shard_slice in shard_slices
            ],
        }
    )


def _aggregate_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, a row of summed counts per key, and each request's indices into those keys."""
    request_keys = [
        _decompress_array(deltas, np.uint64).cumsum()
        for deltas in requests["gaps"].to_pylist()
    ]
    keys, key_indices = np.unique(np.concatenate(request_keys), return_inverse=True)
    counts = _decompress_and_concat(requests["counts"]).reshape(len(key_indices), -1)
    totals = np.column_stack(
        [np.bincount(key_indices, column) for column in counts.T]
    ).astype(np.int64)
    return (
        keys,
        totals,
        np.split(key_indices, np.cumsum(list(map(len, request_keys)))[:-1]),
    )


def _build_responses(
    requests: pa.Table, places: Sequence[np.ndarray], values: np.ndarray
) -> pa.Table:
    payloads = [_compress_array(values[key_indices]) for key_indices in places]
    return pa.table(
        {"shard": requests["shard"], "block": requests["block"], "answer": payloads}
    )


def _sum_ngram_counts(requests: pa.Table) -> pa.Table:
    """Sum the partial n-gram counts for one shard and return the totals for each request's keys."""
    _, totals, key_indices = _aggregate_requests(requests)
    return _build_responses(requests, key_indices, totals)


@dataclass(frozen=True)
class _NgramModels:
    """Shared parameters and per-block counting and scoring for both models. Counts are (target, background) pairs."""

    n_words: int
    highest_rank: int
    n_shards: int
    order: int
    backoff: float

    @property
    def base(self) -> int:
        return _FIRST_WORD + self.highest_rank * self.n_shards

    @property
    def n_keys(self) -> int:
        return 1 << min((self.base**self.order).bit_length(), 64)

    def request(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            ngrams, doc_indices, _ = self._grams(block)
            keys, background_counts = np.unique(ngrams, return_counts=True)
            target_keys, target_counts = np.unique(
                ngrams[:, np.array(block["in_target"])[doc_indices]], return_counts=True
            )
            counts = np.zeros((len(keys), 2), np.int64)
            counts[np.searchsorted(keys, target_keys), 0], counts[:, 1] = (
                target_counts,
                background_counts,
            )
            yield _partition_by_shard(
                block["block"], keys, counts, self.n_keys / min(self.n_shards, _FAN_OUT)
            )

    def score(self, blocks: pa.Table, responses: pa.Table) -> pa.Table:
        (block,) = blocks.to_pylist()
        totals = (
            _decompress_and_concat(responses.sort_by("shard")["answer"])
            .reshape(-1, 2)
            .astype(float)
            .T
        )
        ngrams, doc_indices, prev_indices = self._grams(block)
        in_training_set = np.stack(
            [np.array(block["in_target"])[doc_indices], np.ones(len(doc_indices), bool)]
        )

        probability, context_counts = (
            np.full((2, len(doc_indices)), 1 / (self.n_words + 2)),
            None,
        )
        for key_indices in np.unique(ngrams, return_inverse=True)[1].reshape(
            ngrams.shape
        ):
            _, doc_ngram_indices, doc_ngram_counts = np.unique(
                doc_indices << 32 | key_indices, return_inverse=True, return_counts=True
            )
            leave_one_out_counts = (
                totals[:, key_indices]
                - in_training_set * doc_ngram_counts[doc_ngram_indices]
            )
            if context_counts is not None:
                frequency = np.divide(
                    leave_one_out_counts,
                    context_counts,
                    out=probability.copy(),
                    where=context_counts > 0,
                )
                probability = (
                    1 - self.backoff
                ) * frequency + self.backoff * probability
            context_counts = leave_one_out_counts[:, prev_indices]

        n_tokens = np.bincount(doc_indices)
        target_loss, background_loss = (
            np.bincount(doc_indices, loss) / n_tokens for loss in -np.log2(probability)
        )
        doc_columns = {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "in_target": block["in_target"],
        }
        return pa.table(
            {
                **doc_columns,
                "n_tokens": n_tokens,
                "target_loss": target_loss,
                "background_loss": background_loss,
            }
        )

    def _grams(self, block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return, per token, the keys of the n-grams ending at it, its document index and the previous token's index.

        Keys cover orders 0 through ``order``. Documents are treated as circular, so every n-gram is also the context
        of exactly one longer n-gram. A key packs the n-gram's token ids, or hashes them if they need more than 64 bits.
        A bijective multiplicative hash then distributes the keys evenly across the shard ranges.
        """
        id_chunks = [
            [_BOUNDARY],
            *(
                _decompress_array(payload, np.int64)
                for payload in block["word_ids"] or []
            ),
        ]
        word_indices = _decompress_array(block["tokens"], np.uint32)
        tokens = np.concatenate(id_chunks).astype(np.uint64)[word_indices]
        doc_offsets = np.concatenate([[0], np.flatnonzero(word_indices == 0) + 1])
        prev_indices = np.arange(len(tokens)) - 1
        prev_indices[doc_offsets[:-1]] = doc_offsets[1:] - 1
        ngrams = np.zeros((self.order + 1, len(tokens)), np.uint64)
        radix = np.uint64(
            self.base if self.base**self.order <= self.n_keys else _HASH_MULTIPLIER
        )
        for lower_order, higher_order in pairwise(ngrams):
            higher_order[:] = lower_order[prev_indices] * radix + tokens
        return (
            ngrams * np.uint64(_HASH_MULTIPLIER) & np.uint64(self.n_keys - 1),
            offsets_to_segment_ids(doc_offsets),
            prev_indices,
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _delta_encode(sorted_keys: np.ndarray) -> bytes:
    return _compress_array(np.diff(sorted_keys, prepend=np.uint64(0)))


def _compress_array(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array. For small values in a wide dtype, the high bytes form long runs of zeros."""
    return zstandard.compress(values.reshape(-1, 1).view(np.uint8).T.tobytes(), 1)


def _decompress_array(compressed: bytes, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), dtype)


def _decompress_and_concat(payloads: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate(
        [_decompress_array(payload, np.int64) for payload in payloads.to_pylist()]
    )
