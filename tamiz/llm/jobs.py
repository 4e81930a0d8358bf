"""Corpus processing jobs. Each applies one operator to the full ``documents`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.llm.corpus import (
    BENCHMARK,
    IS_HELD_OUT,
    read_documents,
    read_training_labels,
)
from tamiz.llm.cross_entropy import cross_entropy_difference
from tamiz.llm.decontamination import flag_contaminated
from tamiz.llm.frequent_lines import strip_frequent_lines
from tamiz.llm.license_scan import scan_licenses
from tamiz.llm.near_duplicates import near_duplicates
from tamiz.llm.packing import pack_documents
from tamiz.llm.quality_classifier import score_quality
from tamiz.llm.secret_samples import generate_labelled_samples
from tamiz.llm.secret_scan import SECRET_PATTERNS, fit_secret_model, scan_secrets
from tamiz.llm.text_statistics import text_statistics
from tamiz.llm.token_counts import count_tokens, line_sections
from tamiz.llm.tokenizing import resolve_tokenizer_path
from tamiz.llm.toxicity import fit_toxicity, score_toxicity
from tamiz.sources.paths import CandidatePaths

COUNTING_TOKENIZER = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"


def toxicity_scores(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Score each document for toxicity, using dictionaries fitted on the training labels."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(score_toxicity(docs, model), threshold=0.5)


def duplicate_groups(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Group near-duplicates (Jaccard similarity >= 0.85 on three-word shingles) and keep the first of each group."""
    return near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.85
    )


def quality_rules(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Flag documents that are too short, are repetitive, or have little text left after boilerplate removal."""
    stripped = strip_frequent_lines(read_documents(spark, data_dir), host="source")
    return stripped.select("*", text_statistics(F.col("text"))).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed",
        "NOT base_failed AND NOT depleted AS kept",
        "n_removed_lines",
        "bigint(length(clean_text)) AS clean_chars",
    )


def benchmark_contamination(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return flag_contaminated(
        read_documents(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def target_likeness(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Score each document by cross-entropy difference, comparing the high-quality training set to the full corpus."""
    return cross_entropy_difference(
        read_documents(spark, data_dir), _read_trusted_ids(spark, data_dir)
    )


def line_token_counts(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Count the tokens in each document, with a per-line breakdown."""
    return count_tokens(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
        line_sections(),
    )


def secret_findings(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Report the spans of known credential formats and other random strings per document, without exposing the values.

    The span of an assignment runs from its keyword to the end of its value.
    """
    docs = read_documents(spark, data_dir)
    findings = scan_secrets(
        docs, fit_secret_model(generate_labelled_samples(docs)), whole_matches=True
    )
    span_list_template = "concat_ws(',', transform({}, span -> concat_ws(':', span.kind, span.start, span.end)))"
    known_spans_expr = span_list_template.format(
        "filter(spans, span -> span.kind != 'random')"
    )
    return findings.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in SECRET_PATTERNS
        ),
        f"sha2({known_spans_expr}, 256) AS base_sha256",
        f"{span_list_template.format('spans')} AS spans",
    )


def license_findings(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Detect the licenses declared in each document and report their most restrictive category."""
    return scan_licenses(read_documents(spark, data_dir))


def packed_pieces(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's location and token id checksum."""
    docs = read_documents(spark, data_dir)
    return build_piece_manifest(
        pack_documents(
            docs, resolve_tokenizer_path(PACKING_TOKENIZER), output_dir=output_dir
        )
    )


def quality_scores(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Score each document for quality, using only the positive labels from the training split."""
    return _select_predictions(
        score_quality(
            read_documents(spark, data_dir), _read_trusted_ids(spark, data_dir)
        ),
        threshold=0.3,
    )


JOBS = (
    toxicity_scores,
    duplicate_groups,
    quality_rules,
    benchmark_contamination,
    target_likeness,
    line_token_counts,
    secret_findings,
    license_findings,
    packed_pieces,
    quality_scores,
)


def build_piece_manifest(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each packed piece's location and the CRC-32 of its token ids, followed by ``extra_cols``."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def _read_trusted_ids(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    return (
        read_training_labels(spark, data_dir, "quality")
        .filter("label = 1")
        .select("doc_id")
    )


def _select_predictions(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", F.expr(IS_HELD_OUT).alias("held_out"), "score", predicted
    )
