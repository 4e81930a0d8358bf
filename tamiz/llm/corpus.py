"""Corpus table definitions and the document projection shared by all operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.runtime import partition_count
from tamiz.sources.paths import CandidatePaths
from tamiz.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})

# Replace null text with an empty string, and invalid UTF-8 bytes with the Unicode replacement character.
CLEAN_TEXT_EXPR = "coalesce(make_valid_utf8(text), '')"

# Selects the 20% holdout set, whose labels are never used for training.
IS_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"

# Composite key that distinguishes documents even when ids are null or duplicated.
DOCUMENT_KEY = ["doc_id", "text_key"]

_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit. Results are unaffected.

    Spark defaults to 64 MB, and both the JVM and the Python worker hold several off-heap copies of each batch.
    """
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, _BATCH_BYTES)


def read_documents(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Read the documents. Text processing is expensive, so repartition if there are fewer partitions than cores."""
    docs = DOCUMENTS.read(spark, data_dir)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism) if partition_count(docs) < parallelism else docs
    )


def read_training_labels(
    spark: SparkSession, data_dir: CandidatePaths, label_col: str
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the labelled documents outside the holdout set."""
    return (
        LABELS.read(spark, data_dir)
        .filter(f"NOT ({IS_HELD_OUT})")
        .select("doc_id", F.col(label_col).alias("label"))
    )


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and ``extra_cols``, dropping other columns to avoid name collisions."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("bigint"),
        F.expr(CLEAN_TEXT_EXPR).alias("text"),
        *extra_cols,
    )


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Like ``select_texts``, but include all ``DOCUMENT_KEY`` columns."""
    return select_texts(docs, F.xxhash64("text").alias("text_key"), *extra_cols)


def sample_by_id_hash(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows by a hash of ``doc_id``, so the sample is independent of partitioning."""
    return df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so Spark doesn't re-evaluate it per inner array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]
