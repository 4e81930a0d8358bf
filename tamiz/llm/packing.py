"""Pack tokenised documents into fixed-size training sequences using the minimum bin slack heuristic.

Documents are split into pieces no longer than the context window. The packing plan uses only the histogram of piece
lengths, so planning time is independent of corpus size. The plan allocates slot ranges to each length, and each piece
is mapped to a slot by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.llm.batches import WorkerBroadcast, split_batches
from tamiz.llm.corpus import select_texts
from tamiz.llm.tokenizing import ID_BYTES, Encoder, packed_ids
from tamiz.operators.joins import lookup
from tamiz.operators.ordering import with_running_totals
from tamiz.runtime import checkpoint, pickle_module_by_value, create_small_df
from tamiz.sources.outputs import JobOutput

pickle_module_by_value(__name__)

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, block long, rank long"
_SLOT_SCHEMA = "length long, first_rank long, n_slots long, per_window long, first_position long, stride long"


class SlotRange(NamedTuple):
    """Slots for ``n_slots`` pieces of one length, in runs of ``per_window``. Positions are global token offsets."""

    length: int
    first_rank: int
    n_slots: int
    per_window: int
    first_position: int
    stride: int


def solve_subset_sum(counts: Mapping[int, int], target: int) -> Counter[int]:
    """Return piece counts per length, bounded by ``counts``, with the largest total not exceeding ``target``.

    Bit s of ``reachable`` is set if some subset sums to s. Lengths are processed in descending order, with counts split
    into groups of 1, 2, 4 and so on. The search stops at an exact fit, which saves short pieces for later windows.
    """
    reachable, mask, steps = 1, (2 << target) - 1, []
    for length in range(target, 0, -1):
        remaining = min(counts.get(length, 0), target // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> target:
            break

    total = reachable.bit_length() - 1
    selected = Counter()
    for prev_reachable, length, group_size in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def plan_slots(
    counts: Mapping[int, int], capacity: int, max_slack: int
) -> list[SlotRange]:
    """Build a packing plan from ``counts``, the number of pieces of each length.

    Each window pattern takes the longest remaining piece plus the best fit for the space left, and is repeated while
    enough pieces remain. Some length then has fewer pieces than the pattern needs, so the plan size is bounded by
    ``capacity`` alone. Pieces whose best pattern leaves more than ``max_slack`` tokens unused are concatenated at the
    end, crossing window boundaries.
    """
    remaining = Counter(counts)
    unpacked = []
    slots = []
    position = 0
    for longest in sorted(counts, reverse=True):
        while remaining[longest]:
            remaining[longest] -= 1
            pattern = Counter([longest]) + solve_subset_sum(
                remaining, capacity - longest
            )
            remaining[longest] += 1
            if capacity - sum(pattern.elements()) > max_slack:
                unpacked.append((longest, remaining.pop(longest)))
                break
            n_windows = min(remaining[length] // n for length, n in pattern.items())
            start = position
            for length, n in pattern.items():
                slots.append(
                    SlotRange(
                        length,
                        counts[length] - remaining[length],
                        n * n_windows,
                        n,
                        start,
                        capacity,
                    )
                )
                remaining[length] -= n * n_windows
                start += n * length
            position += n_windows * capacity
    for length, n in unpacked:
        slots.append(SlotRange(length, counts[length] - n, n, 1, position, length))
        position += n * length
    return slots


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    max_slack: int = 8,
    output_dir: str | None = None,
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids`` (little-endian
    32-bit), ``doc_tokens``, ``sequence_id`` (contiguous from 0) and ``offset`` (in the sequence, contiguous from 0).
    Every sequence except the last has at most ``max_slack`` unused positions. Documents are split every ``capacity``
    tokens, and elsewhere only to meet that bound; ``max_slack=capacity`` disables the extra splits.

    Texts are tokenised once and written to the ``pieces`` table under ``output_dir``, or under a new subdirectory of
    the shared directory. The plan depends only on lengths; pieces of equal length are assigned slots in input order.

    Null or blank texts produce only ``end_id``, and long texts are not truncated. Every row is packed, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    encoder = WorkerBroadcast(spark, Encoder(tokenizer_path))
    encoded = select_texts(docs).mapInArrow(
        partial(_split_into_pieces, encoder=encoder, capacity=capacity, end_id=end_id),
        _PIECE_SCHEMA,
    )
    pieces = JobOutput(spark, "packing", output_dir).write("pieces", encoded)

    partition_counts = checkpoint(
        pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    )
    length_counts = dict(partition_counts.groupBy("length").sum("n").collect())
    slots = F.broadcast(
        create_small_df(
            spark, plan_slots(length_counts, capacity, max_slack), _SLOT_SCHEMA
        )
    )
    rank_offsets = with_running_totals(
        partition_counts, ["n"], ["block"], ["length"]
    ).select("length", "block", "n_before")

    ranked = lookup(pieces, rank_offsets, ["length", "block"], "inner").join(
        slots, "length"
    )
    assigned = ranked.withColumn("slot", F.expr("n_before + rank - first_rank")).filter(
        "slot >= 0 AND slot < n_slots"
    )
    position_expr = (
        "first_position + slot div per_window * stride + slot % per_window * length"
    )
    positioned = assigned.selectExpr(
        "*",
        f"{position_expr} AS position",
        f"{capacity} - position % {capacity} AS room",
    )
    split_expr = "if(length <= room, array((0L, length + 0)), array((0L, room + 0), (room + 0, length - room)))"
    return positioned.selectExpr(
        "*", f"inline({split_expr}) AS (skipped, taken)"
    ).selectExpr(
        "doc_id",
        "start + skipped AS start",
        "taken AS length",
        f"substring(ids, int({ID_BYTES} * skipped + 1), int({ID_BYTES} * taken)) AS ids",
        "doc_tokens",
        f"(position + skipped) div {capacity} AS sequence_id",
        f"(position + skipped) % {capacity} AS offset",
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into training rows of ``sequence_id``, ``doc_ids``, ``offsets``, ``n_tokens`` and ``ids``.

    ``ids`` is padded to ``capacity``, unless the number of tokens is a power of two.
    """
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_parts, F.sum("length").alias("n_tokens")
    )
    concat_expr = "aggregate(parts.ids, X'', (so_far, part) -> concat(so_far, part))"
    size_expr = f"int({ID_BYTES} * if(bit_count(n_tokens) = 1, n_tokens, {capacity}))"
    pad_expr = (
        f"rpad({concat_expr}, {size_expr}, X'{packed_ids([pad_id]).hex()}') AS ids"
    )
    return sequences.selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
        "n_tokens",
        pad_expr,
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch],
    encoder: WorkerBroadcast,
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenise and split documents every ``capacity`` tokens, ranking pieces of equal length within the partition."""
    column_names = [column.split()[0] for column in _PIECE_SCHEMA.split(", ")]
    schema = pa.schema(
        {name: pa.binary() if name == "ids" else pa.int64() for name in column_names}
    )
    partition_id = TaskContext.get().partitionId()
    length_counts = Counter()
    end_bytes = packed_ids([end_id])
    for batch in split_batches(batches):
        rows = []
        for doc_id, encoded in zip(
            batch["doc_id"].to_pylist(), encoder.value.encode(batch["text"])
        ):
            ids = encoded + end_bytes
            n_tokens = len(encoded) // ID_BYTES + 1
            for start in range(0, n_tokens, capacity):
                length = min(capacity, n_tokens - start)
                piece = ids[ID_BYTES * start : ID_BYTES * (start + length)]
                rows.append(
                    (
                        doc_id,
                        start,
                        length,
                        n_tokens,
                        piece,
                        partition_id,
                        length_counts[length],
                    )
                )
                length_counts[length] += 1
        yield pa.record_batch(list(zip(*rows)), schema=schema)
