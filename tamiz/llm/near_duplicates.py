"""Near-duplicate document clustering using MinHash LSH and connected components.

An LSH bucket can hold a large fraction of the corpus, so candidate pairs are never materialized. There are four steps:

1. Deduplicate documents with identical shingle sets, and hash one representative of each into a bucket per band.
2. Assign each candidate an anchor: the most central document in its buckets. Partition each anchor's documents into
   bounded-size *cells*, replicate the anchor to each, and verify all edges within a cell on the full shingle sets.
   This shuffles each text once, and close duplicates get their anchor's label no matter how many there are.
3. Split buckets that still contain several labels into tiles, where documents outside the most common label are
   prefiltered against all others using compact sketches. Matches are verified in additional cells, so no edge is lost.
4. Compute connected components over the verified edges by alternating large-star and small-star steps.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.llm.batches import MAX_CHUNK_BYTES, split_batches
from tamiz.llm.corpus import select_texts
from tamiz.llm.minhash import MinHash, CandidateFilter, build_shingle_sets
from tamiz.operators.components import connected_components
from tamiz.operators.joins import broadcast_if_small, skew_aware_join
from tamiz.runtime import (
    Materializer,
    checkpoint,
    scratch_tables,
    pickle_module_by_value,
)

pickle_module_by_value(__name__)

# When sizing cells, a document counts as one slot per this many shingles.
_SHINGLES_PER_SLOT = 4096

# Small batches keep the shingles in the CPU cache while each hash function is applied to them.
_SIGNATURE_BATCH_BYTES = 256 << 10

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, buckets array<long>"
_CLUSTERED_SCHEMA = "doc_id long, cell long, label long, text string, n_shingles long, signature binary, parity binary"

Member = dict[str, Any]


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    band_rows: int = 6,
    miss: float = 1e-6,
    cell_documents: int = 200,
    tile_documents: int = 512,
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``
    (whether the row has that id) for every input row. Every match is verified on the full sets of 64-bit shingle
    hashes. ``miss`` is the LSH false negative rate for a pair at the threshold; it is lower for more similar pairs.
    ``cell_documents`` and ``tile_documents`` only size the units of work and do not limit the results.

    Text is split on ASCII whitespace and A-Z are lowercased. A text shorter than one shingle becomes a single shingle;
    null or blank texts have no shingles and match nothing. Long texts are not truncated. Rows with the same id form one
    node that can match through any of their texts, and each gets an output row. Rows with a null id match nothing and
    are kept. Other columns are ignored, and empty input returns no rows.
    """
    family = MinHash(threshold, band_rows, miss)
    texts = select_texts(docs)
    cluster_cells = partial(
        _cluster_within_cells, family=family, shingle_words=shingle_words
    )
    with scratch_tables(docs.sparkSession) as materialize:
        sketches = materialize(
            texts.mapInArrow(
                partial(_compute_sketches, family=family, shingle_words=shingle_words),
                _SKETCH_SCHEMA,
            )
        )
        eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        representatives = eligible.groupBy("digest").agg(F.min("doc_id").alias("label"))
        exact_clusters = materialize(
            skew_aware_join(eligible, representatives, ["digest"]).drop("digest")
        )

        members = materialize(
            _find_shared_buckets(exact_clusters.filter("doc_id = label"))
        )
        assignments = broadcast_if_small(
            materialize(_assign_cells_by_anchor(members, cell_documents, materialize))
        )
        cell_clusters = materialize(
            cluster_cells(
                texts.join(assignments, "doc_id").withColumn("label", F.col("doc_id"))
            )
        )

        assignments = broadcast_if_small(
            materialize(
                _assign_cross_cell_candidates(
                    members, cell_clusters, family, tile_documents, materialize
                )
            )
        )
        cross_cell_clusters = cluster_cells(
            cell_clusters.select("doc_id", "label", "text").join(assignments, "doc_id")
        )

        edges = [
            df.select("doc_id", "label")
            for df in (exact_clusters, cell_clusters, cross_cell_clusters)
        ]
        components = connected_components(edges[0].union(edges[1]).union(edges[2]))
        with_components = sketches.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        result_exprs = [
            "coalesce(component, doc_id) AS component_id",
            "component IS NULL AS kept",
        ]
        return checkpoint(
            with_components.selectExpr("doc_id", "n_shingles", *result_exprs)
        )


def drop_near_duplicates(docs: DataFrame, **options: Any) -> DataFrame:
    """Keep the document with the smallest id in each ``near_duplicates`` cluster, preserving all columns.

    Rows that share a kept id are deduplicated by text. Rows with a null id are always kept.
    """
    id_counts = (
        near_duplicates(docs, **options)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    affected_ids = checkpoint(id_counts.filter("NOT kept OR count > 1"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select(F.col("doc_id").alias("id")))
        return docs.join(ids, docs["doc_id"] == ids["id"], how)

    unaffected_docs = filter_by_ids(affected_ids, "left_anti")
    repeated_ids = affected_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        filter_by_ids(repeated_ids, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def _find_shared_buckets(distinct_sketches: DataFrame) -> DataFrame:
    entries = distinct_sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("bucket_size"))
        .filter("bucket_size > 1")
    )
    return skew_aware_join(entries, shared_buckets, ["bucket"], "inner")


def _assign_cells_by_anchor(
    members: DataFrame, cell_documents: int, materialize: Materializer
) -> DataFrame:
    """Assign each candidate a primary cell, and replicate each anchor to all the cells of its group."""
    candidates = members.groupBy("doc_id").agg(
        F.struct(F.sum("bucket_size").alias("centrality"), "doc_id").alias("rank"),
        F.ceil(F.max("n_shingles") / _SHINGLES_PER_SLOT).alias("places"),
        F.collect_set("bucket").alias("buckets"),
    )
    entries = candidates.select(
        "doc_id", "rank", "places", F.explode("buckets").alias("bucket")
    )
    bucket_hubs = entries.groupBy("bucket").agg(F.max("rank").alias("hub"))
    anchor_aggs = [
        F.max("hub")["doc_id"].alias("anchor"),
        F.max("places").alias("places"),
    ]
    doc_anchors = materialize(
        skew_aware_join(entries, bucket_hubs, ["bucket"])
        .groupBy("doc_id")
        .agg(*anchor_aggs)
    )

    anchors = doc_anchors.groupBy("anchor").agg(
        F.ceil(F.sum("places") / cell_documents).alias("n_cells")
    )
    primary_assignments = skew_aware_join(doc_anchors, anchors, ["anchor"]).selectExpr(
        "doc_id", "anchor", "pmod(xxhash64(doc_id), n_cells) AS part", "true AS at_home"
    )
    anchor_replicas = anchors.selectExpr(
        "anchor AS doc_id", "anchor", "explode(sequence(0L, n_cells - 1))", "false"
    )
    assignments = primary_assignments.union(anchor_replicas).groupBy(
        "doc_id", F.xxhash64("anchor", "part").alias("cell")
    )
    return assignments.agg(
        F.max("at_home").alias("at_home"), F.expr("max(doc_id = anchor) AS leads")
    )


def _assign_cross_cell_candidates(
    members: DataFrame,
    cell_clusters: DataFrame,
    family: MinHash,
    tile_documents: int,
    materialize: Materializer,
) -> DataFrame:
    """Assign candidate matches that span two cells to a new cell keyed by that pair of cells."""
    labelled = members.select("bucket", "doc_id").join(
        cell_clusters.select("doc_id", "label", "cell"), "doc_id"
    )
    label_stats = labelled.groupBy("bucket", "label").agg(
        F.count("*").alias("n"),
        F.min("cell").alias("first_cell"),
        F.max("cell").alias("last_cell"),
    )
    bucket_stats = label_stats.groupBy("bucket").agg(
        F.expr("max(struct(n, label)).label AS majority"),
        F.ceil((F.sum("n") - F.max("n")) / tile_documents).alias("n_rows"),
        F.ceil(F.sum("n") / tile_documents).alias("n_columns"),
        F.expr("min(first_cell) != max(last_cell) AS spans_cells"),
    )
    mixed_buckets = broadcast_if_small(
        materialize(
            bucket_stats.filter("n_rows > 0 AND spans_cells").drop("spans_cells")
        )
    )
    entries = (
        members.select("bucket", "doc_id")
        .join(mixed_buckets, "bucket")
        .join(cell_clusters.drop("text"), "doc_id")
    )

    tile_row = "pmod(xxhash64(doc_id), n_rows)"
    tile_column = "pmod(xxhash64(doc_id), n_columns)"
    build_side = f"transform(sequence(0L, n_rows - 1), r -> (xxhash64(bucket, r, {tile_column}) AS tile, false AS probes))"
    probe_side = f"transform(sequence(0L, n_columns - 1), c -> (xxhash64(bucket, {tile_row}, c) AS tile, true AS probes))"
    sketch_columns = ["doc_id", "label", "cell", "n_shingles", "signature", "parity"]
    tiles = entries.selectExpr(
        *sketch_columns,
        f"inline(if(label = majority, {build_side}, concat({build_side}, {probe_side})))",
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    candidates = sorted_tiles.mapInArrow(
        partial(_filter_tile_candidates, family=family),
        "doc_id long, cell long, other_cell long",
    )
    cell_pair_expr = (
        "xxhash64(least(cell, other_cell), greatest(cell, other_cell)) AS cell"
    )
    return candidates.selectExpr(
        "doc_id", cell_pair_expr, "true AS at_home", "false AS leads"
    ).distinct()


def _cluster_within_cells(
    seated: DataFrame, family: MinHash, shingle_words: int
) -> DataFrame:
    """Cluster the documents in each cell and add their sketches. Each cluster takes its first member's label."""
    sorted_cells = seated.repartition("cell").sortWithinPartitions(
        "cell", F.desc("leads"), "doc_id"
    )
    return sorted_cells.mapInArrow(
        partial(_cluster_cell_batches, family=family, shingle_words=shingle_words),
        _CLUSTERED_SCHEMA,
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], family: MinHash, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SIGNATURE_BATCH_BYTES):
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(shingle_sets.bounds),
                "digest": [
                    xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets.each()
                ],
                "buckets": list(family.buckets(family.signatures(shingle_sets))),
            }
        )


def _attach_shingle_sets(
    batches: Iterator[pa.RecordBatch], family: MinHash, shingle_words: int
) -> Iterator[Member]:
    for batch in split_batches(batches, _SIGNATURE_BATCH_BYTES):
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        for row, hashes, signature in zip(
            batch.to_pylist(),
            shingle_sets.each(),
            family.signatures(shingle_sets).astype(np.uint8),
        ):
            sketch = {
                "n_shingles": len(hashes),
                "signature": signature.tobytes(),
                "parity": family.parity(hashes),
            }
            yield row | sketch | {"hashes": hashes}


def _build_candidate_filter(
    members: Sequence[Member], family: MinHash
) -> CandidateFilter:
    return CandidateFilter(
        family, *zip(*map(itemgetter("n_shingles", "signature", "parity"), members))
    )


def _cluster_cell_batches(
    batches: Iterator[pa.RecordBatch], family: MinHash, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    column_names = [column.split()[0] for column in _CLUSTERED_SCHEMA.split(", ")]
    buffer, buffer_size = [], 0
    for _, cell_rows in groupby(
        _attach_shingle_sets(batches, family, shingle_words), itemgetter("cell")
    ):
        members = list(cell_rows)
        candidate_filter = _build_candidate_filter(members, family)
        labels = np.array([member["label"] for member in members])
        for i, member in enumerate(members):
            candidates = i + np.flatnonzero(labels[i:] != labels[i])
            for j in candidate_filter.passing(i, candidates):
                if labels[j] != labels[i] and family.similar(
                    member["hashes"], members[j]["hashes"]
                ):
                    merge_mask = (labels == labels[i]) | (labels == labels[j])
                    labels[merge_mask] = labels[merge_mask.argmax()]
        for member, label in zip(members, labels.tolist()):
            if member["at_home"]:
                buffer.append(
                    {name: member[name] for name in column_names} | {"label": label}
                )
                buffer_size += len(member["text"]) + len(member["signature"])
        if buffer_size > MAX_CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _filter_tile_candidates(
    batches: Iterator[pa.RecordBatch], family: MinHash
) -> Iterator[pa.RecordBatch]:
    for _, tile_rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("tile")
    ):
        members = list(tile_rows)
        ids, labels, cells, is_probe = map(
            np.array,
            zip(*map(itemgetter("doc_id", "label", "cell", "probes"), members)),
        )
        candidate_filter = _build_candidate_filter(members, family)
        matches = set()
        for i in np.flatnonzero(is_probe):
            candidates = np.flatnonzero(
                ~is_probe & (labels != labels[i]) & (cells != cells[i])
            )
            for j in candidate_filter.passing(i, candidates):
                matches.add((ids[i], cells[i], cells[j]))
                matches.add((ids[j], cells[j], cells[i]))
        if matches:
            yield pa.record_batch(
                list(map(np.array, zip(*matches))), ["doc_id", "cell", "other_cell"]
            )
