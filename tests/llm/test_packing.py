import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tamiz.llm import jobs
from tamiz.llm.corpus import DOCUMENTS
from tamiz.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
    plan_slots,
)
from tamiz.llm.tokenizing import Encoder, packed_ids, resolve_tokenizer_path
from tests.llm.texts import EDGE_CASE_ROWS, make_edge_case_documents, generate_text
from tests.support import read_records

piece_counts = st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=5)


def tokenize_full_texts(texts, name=jobs.PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_validated_sequence_lengths(pieces):
    """Assert that sequence IDs and offsets are contiguous, and return the token count of each sequence."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return [lengths[sequence_id] for sequence_id in range(len(lengths))]


@settings(max_examples=150)
@given(piece_counts, st.integers(0, 70))
def test_subset_sum_minimizes_slack(counts, capacity):
    selected = solve_subset_sum(counts, capacity)
    sums = (
        np.dot(quantities, list(counts))
        for quantities in product(*(range(n + 1) for n in counts.values()))
    )
    assert selected <= Counter(counts) and sum(selected.elements()) == max(
        total for total in sums if total <= capacity
    )


@settings(max_examples=150)
@given(piece_counts, st.sampled_from([0, 3, 40]))
def test_plan_assigns_each_piece_one_non_overlapping_slot(counts, max_slack):
    occupied, ranks = [], defaultdict(list)
    for slots in plan_slots(counts, 40, max_slack):
        for slot in range(slots.n_slots):
            window, slot_in_window = divmod(slot, slots.per_window)
            start = (
                slots.first_position
                + window * slots.stride
                + slot_in_window * slots.length
            )
            assert max_slack < 40 or start % 40 + slots.length <= 40
            occupied += range(start, start + slots.length)
            ranks[slots.length].append(slots.first_rank + slot)
    assert len(set(occupied)) == len(occupied) and ranks == {
        length: list(range(n)) for length, n in counts.items()
    }


def test_plan_fills_windows_where_greedy_packing_leaves_gaps():
    plan = plan_slots({4: 10**12, 3: 2 * 10**12}, capacity=10, max_slack=10)
    assert [(slots.length, slots.per_window, slots.n_slots) for slots in plan] == [
        (4, 1, 10**12),
        (3, 2, 2 * 10**12),
    ]


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    texts += ["It's 42,5°C!!  <|ENDOFTEXT|>'s ~ a~ ́x\x1c\x85y", "¦ ¦", "Ba, ba."]
    encoder = Encoder(resolve_tokenizer_path(name))
    expected = list(map(packed_ids, tokenize_full_texts(texts, name)))
    assert encoder.encode(pa.array(texts)) == expected
    assert encoder.encode(pa.array(texts)[4:]) == expected[4:]


def test_packed_sequences_preserve_all_document_tokens(spark, as_if_large):
    rows = [
        *((i, generate_text(i, i)) for i in range(10, 60)),
        *((i, "the " * 69) for i in range(60, 400)),
    ]
    packed_df = pack_documents(
        make_edge_case_documents(spark, rows),
        resolve_tokenizer_path(jobs.PACKING_TOKENIZER),
        128,
        max_slack=2,
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df, 128, pad_id=7).collect()
    }

    lengths = get_validated_sequence_lengths(pieces)
    assert 126 <= min(lengths[:-1]) and max(lengths) <= 128
    for sequence_id, length in enumerate(lengths):
        assert sequences[sequence_id][4 * length :] == packed_ids(
            [7] * (128 - length) * (length.bit_count() > 1)
        )

    actual = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(
                sequences[piece.sequence_id], "<u4", piece.length, 4 * piece.offset
            ).tolist(),
            piece.start,
        )
    )
    doc_ids, texts = zip(*EDGE_CASE_ROWS, *rows)
    tokenized_docs = [
        (doc_id, [*tokens, 1])
        for doc_id, tokens in zip(doc_ids, tokenize_full_texts(texts))
    ]
    assert actual == Counter(
        (doc_id, len(tokens), *pair)
        for doc_id, tokens in tokenized_docs
        for pair in enumerate(tokens)
    )


def test_job_packs_sample_documents_with_little_padding_and_few_splits(spark, data_dir):
    docs = read_records(data_dir, DOCUMENTS)
    pieces = jobs.packed_pieces(spark, data_dir).collect()
    token_ids = {
        doc["doc_id"]: [*tokens, 1]
        for doc, tokens in zip(docs, tokenize_full_texts(doc["text"] for doc in docs))
    }
    packed_counts = Counter()
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            packed_ids(
                token_ids[piece.doc_id][piece.start : packed_counts[piece.doc_id]]
            )
        )
    lengths = get_validated_sequence_lengths(pieces)
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    assert max(lengths) <= 2048 and len(lengths) <= sum(lengths) // 2048 + 2
    assert sum(piece.start % 2048 > 0 for piece in pieces) < 0.05 * len(docs)
