import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tamiz.llm import jobs, sql
from tamiz.llm.minhash import MinHash, CandidateFilter, build_shingle_sets
from tamiz.llm.near_duplicates import near_duplicates
from tests.brute_force import find_connected_components
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql, assert_rows


def get_shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def cluster_by_brute_force(rows, width, threshold_pct):
    shingle_sets = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in shingle_sets
            if shingles and doc_id is not None
        ],
        2,
    )
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    ]
    component_ids = find_connected_components(edges)
    return [
        (i, len(shingles), component_ids.get(i, i), component_ids.get(i, i) == i)
        for i, shingles in shingle_sets
    ]


def make_near_duplicates(seed, n_copies, n_words):
    """Generate variants by replacing a few words in earlier ones, so many pairs fall on each side of the threshold."""
    rng = random.Random(seed)
    variants = [generate_text(seed, n_words).split()]
    for i in range(n_copies):
        words = list(rng.choice(variants))
        for position in rng.sample(range(n_words), rng.randint(0, 4)):
            words[position] = f"edit{i}"
        variants.append(words)
    return [" ".join(words) for words in variants]


@given(
    st.lists(st.text("aAbÉé \t\n\x0b\x1c ", max_size=25), min_size=1, max_size=40),
    st.integers(1, 5),
)
def test_hashed_shingles_preserve_set_and_intersection_sizes(texts, width):
    hashed_sets = [
        set(hashes.tolist())
        for hashes in build_shingle_sets(pa.array(texts), width).each()
    ]
    exact_sets = [get_shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in exact_sets for b in exact_sets
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.85, 1.0])
def test_banding_and_candidate_filter_keep_all_similar_pairs(threshold):
    minhash = MinHash(threshold, band_rows=6, miss=1e-6)
    texts = [
        text[: 400 + 4 * i] for i, text in enumerate(make_near_duplicates(1, 120, 160))
    ] * 2
    shingle_sets = build_shingle_sets(pa.array(texts), 3)
    shingles = shingle_sets.each()
    signatures = minhash.signatures(shingle_sets)
    buckets = minhash.buckets(signatures)
    byte_signatures = [row.tobytes() for row in signatures.astype(np.uint8)]
    candidate_filter = CandidateFilter(
        minhash,
        list(map(len, shingles)),
        byte_signatures,
        list(map(minhash.parity, shingles)),
    )
    for i in range(len(shingles) // 2):
        similar = {
            j for j in range(len(shingles)) if minhash.similar(shingles[i], shingles[j])
        }
        assert similar <= set(
            candidate_filter.passing(
                i, np.flatnonzero((buckets == buckets[i]).any(axis=1))
            )
        )
        jaccard = len(np.intersect1d(shingles[0], shingles[i])) / len(
            np.union1d(shingles[0], shingles[i])
        )
        assert threshold == 1 or (
            signatures[0] == signatures[i]
        ).mean() == pytest.approx(jaccard, abs=0.16)


def test_clusters_split_across_cells_and_tiles_match_brute_force(spark):
    texts = [
        *make_near_duplicates(2, 300, 100),
        *make_near_duplicates(3, 40, 300),
        *[generate_text("exact", 30)] * 150,
    ]
    words = [f"w{i}" for i in range(22)]
    texts += [
        " ".join(words),
        " ".join(words[:19]).upper(),
        " ".join(words[4:]),
        "two words",
        "TWO\twords",
        "two",
    ]
    ids = random.Random(0).sample(range(10, 1 << 62), len(texts))
    rows = list(zip(ids, texts))
    actual = near_duplicates(
        make_edge_case_documents(spark, rows),
        3,
        0.85,
        cell_documents=12,
        tile_documents=16,
    ).collect()
    assert_rows(actual, cluster_by_brute_force([*EDGE_CASE_ROWS, *rows], 3, 85))
    original, at_threshold, below_threshold = (
        {row.doc_id: row.component_id for row in actual}[i] for i in ids[-6:-3]
    )
    assert original == at_threshold != below_threshold


def test_duplicate_groups_job_matches_sql(spark, small_data_dir):
    assert_matches_sql(
        jobs.duplicate_groups(spark, small_data_dir),
        sql.DUPLICATE_GROUPS_SQL,
        small_data_dir,
    )
