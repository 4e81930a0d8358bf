"""Removal of boilerplate lines shared by many documents from the same host, such as menus, footers and notices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.llm.corpus import DOCUMENT_KEY, select_keyed_texts, let
from tamiz.operators.joins import broadcast_if_small, skew_aware_join
from tamiz.runtime import checkpoint, scratch_tables

_DIGITS = r"\p{Nd}+"
_NOT_LETTERS_OR_DIGITS = r"[^\p{L}\p{M}\p{N}\n]+"


def strip_frequent_lines(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = 20,
    max_share: float = 0.1,
    min_documents: int = 5,
    min_kept_share: float = 0.3,
    min_kept_chars: int = 100,
) -> DataFrame:
    """Remove lines that repeat across a host's documents, and flag documents left with too little text.

    Lines are compared by hash after lowercasing, dropping non-alphanumeric characters and replacing each number with
    0. Lines without letters or digits are never removed. A line is removed if it appears in more than
    ``max_documents`` of the host's distinct documents, or in more than ``max_share`` of them and at least
    ``min_documents``. A document with any line removed is flagged as ``depleted`` if less than ``min_kept_share`` of
    its characters or fewer than ``min_kept_chars`` remain.

    Returns ``doc_id``, ``text``, ``clean_text``, ``n_removed_lines`` and ``depleted`` for each input row. Counting
    shuffles only hashes, keyed by (host, line) and partially aggregated before each shuffle, so a hot host or line
    does not cause skew.

    Null texts are treated as empty and have no lines removed, and long texts are not truncated. Rows with a null host
    are grouped as one host. Rows with the same id and text count as one document but are all returned, and null ids
    are treated like any other id. Other columns are ignored, and empty input returns no rows.
    """
    keyed_docs = select_keyed_texts(docs, F.xxhash64(docs[host]).alias("host"))
    normalized = F.regexp_replace(
        F.regexp_replace(F.lower("text"), _NOT_LETTERS_OR_DIGITS, ""), _DIGITS, "0"
    )
    lines = keyed_docs.select(
        *DOCUMENT_KEY,
        "host",
        F.posexplode(F.split(normalized, "\n")).alias("place", "line"),
    )

    with scratch_tables(docs.sparkSession) as materialize:
        lines = materialize(
            lines.filter("line != ''").withColumn("line", F.xxhash64("line"))
        )
        doc_count = F.count_distinct(F.xxhash64(*DOCUMENT_KEY))
        line_counts = (
            lines.groupBy("host", "line").agg(doc_count.alias("n")).filter("n > 1")
        )
        line_counts = skew_aware_join(
            line_counts,
            lines.groupBy("host").agg(doc_count.alias("host_size")),
            ["host"],
        )
        is_frequent = f"n > {max_documents} OR (n >= {min_documents} AND n > {max_share} * host_size)"
        frequent_lines = broadcast_if_small(
            materialize(line_counts.filter(is_frequent).select("host", "line"))
        )
        lines_to_remove = lines.join(frequent_lines, ["host", "line"], "left_semi")
        removals = checkpoint(
            lines_to_remove.groupBy(*DOCUMENT_KEY).agg(
                F.collect_set("place").alias("removed")
            )
        )

    remaining_lines = let(
        F.split("text", "\n"),
        lambda text_lines: F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(text_lines) - 1), "removed"),
            lambda pos: text_lines[pos],
        ),
    )
    stripped = skew_aware_join(
        keyed_docs, broadcast_if_small(removals), DOCUMENT_KEY, nulls_match=True
    ).select(
        "doc_id",
        "text",
        F.when(F.col("removed").isNull(), F.col("text"))
        .otherwise(F.concat_ws("\n", remaining_lines))
        .alias("clean_text"),
        F.expr("coalesce(array_size(removed), 0L) AS n_removed_lines"),
    )
    min_length_expr = f"greatest({min_kept_chars}, {min_kept_share} * length(text))"
    return stripped.withColumn(
        "depleted",
        F.expr(f"n_removed_lines > 0 AND length(clean_text) < {min_length_expr}"),
    )
