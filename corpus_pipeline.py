"""Turn raw documents into packed training sequences in five stages, with intermediate results stored as Parquet.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes the session, the previous stage's output, and the data directory containing ``labels`` and
``benchmark``. Every stage except the last preserves all input columns, including any that are not in the
``documents`` schema. Text is never truncated, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tamiz.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    LABELS,
    read_documents,
    read_training_labels,
)
from tamiz.llm.decontamination import drop_contaminated
from tamiz.llm.jobs import PACKING_TOKENIZER, build_piece_manifest
from tamiz.llm.near_duplicates import drop_near_duplicates
from tamiz.llm.packing import pack_documents
from tamiz.llm.secret_samples import generate_labelled_samples
from tamiz.llm.secret_scan import fit_secret_model, mask_secrets
from tamiz.llm.tokenizing import resolve_tokenizer_path
from tamiz.llm.toxicity import drop_toxic, fit_toxicity
from tamiz.session import build_session
from tamiz.sources.outputs import JobOutput


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, based on text alone. Null text is treated as empty."""
    return drop_toxic(
        docs, fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id in each cluster.

    Repeated rows are kept once. Documents with no words or a null id are never treated as duplicates.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and other random strings. Keeps all rows; null text and text without findings are unchanged."""
    return mask_secrets(docs, fit_secret_model(generate_labelled_samples(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return each piece with its token ids. Null text counts as empty."""
    return build_piece_manifest(
        pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER)), "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. A rerun with the same ``output_dir`` resumes after the last completed stage."""
    output = JobOutput(spark, "corpus_pipeline", output_dir).bind_inputs(
        [DOCUMENTS, LABELS, BENCHMARK], sf_dir
    )
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = output.stage(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mask and pack a corpus."
    )
    parser.add_argument(
        "input", help="the data folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="the folder in which each stage leaves its table"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.input, arguments.output)
