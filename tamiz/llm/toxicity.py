"""Compression-based toxicity scoring: a window scores higher if a dictionary of toxic text improves its compression."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.llm.batches import (
    WorkerBroadcast,
    WordBatch,
    logistic,
    split_words,
    apply_text_udf,
    utf8_bytes,
)
from tamiz.llm.corpus import sample_by_id_hash, select_texts
from tamiz.operators.joins import skew_aware_join
from tamiz.runtime import checkpoint, pickle_module_by_value

pickle_module_by_value(__name__)

# Lowercased text is split on non-alphanumeric ASCII. Defined both as a Spark regex and as a byte translation table.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)

# Zstandard skips matching in the last bytes of its input and stores barely compressible data raw. This padding avoids
# both behaviours and has the same compressed size under any dictionary.
_FRAME_SUFFIX = b" " + b"\n" * 24

_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 6,
    "window_log": 18,
    "hash_log": 17,
    "chain_log": 17,
    "search_log": 2,
}
_ORDINARY_BYTES, _TOXIC_BYTES = 64 << 10, 32 << 10

# Number of slots in the per-worker cache of compression gains for recent words (24 MB).
_WORD_CACHE_SIZE = 1 << 21

# Maximum number of training excerpts per dictionary, and maximum characters per excerpt.
_EXCERPTS, _EXCERPT_CHARS = 20_000, 200

# Per-window compression gains are capped at this many bytes.
_MAX_COMPRESSION_GAIN = 6

# Minimum toxic-to-ordinary frequency ratio, and the significance level, for a stem to count as discriminative.
_CONTRAST, _CHANCE = 50, 1e-5
_STEM_LENGTHS = range(3, 9)


@dataclass(frozen=True)
class CompressionDictionaries:
    """Two zstandard dictionaries, trained separately on ordinary and on toxic text.

    Each word in a window is compressed as a separate frame. This prevents matches from spanning two benign words,
    which halves the error rate, and allows results to be cached per word.
    """

    ordinary: bytes
    toxic: bytes
    window_words: int

    def savings(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's per-window compression gains: the bytes saved by adding the toxic dictionary."""
        data, offsets = utf8_bytes(pc.utf8_lower(texts))
        normalized = pa.py_buffer(data.tobytes().translate(_SEPARATORS_TO_SPACE))
        words = split_words(
            pa.LargeStringArray.from_buffers(
                len(texts), pa.py_buffer(offsets), normalized
            )
        )
        gains_by_text = np.split(
            self._frame_savings(words)[words.index], words.bounds[1:-1]
        )
        window_gains = (
            np.add.reduceat(gains, np.arange(0, len(gains), self.window_words))
            for gains in gains_by_text
        )
        return [gains.clip(0, _MAX_COMPRESSION_GAIN) for gains in window_gains]

    def _frame_savings(self, words: WordBatch) -> np.ndarray:
        hashes = words.hashes()
        slots = hashes % _WORD_CACHE_SIZE
        entries = self._remembered[slots]
        misses = np.flatnonzero(entries["hash"] != hashes)
        frames = [
            b" " + word + _FRAME_SUFFIX
            for word in words.distinct.take(misses).cast(pa.large_binary()).to_pylist()
        ]
        ordinary_sizes, toxic_sizes = (
            np.fromiter(map(len, map(compressor.compress, frames)), np.int32)
            for compressor in self._compressors
        )
        entries["hash"][misses], entries["saving"][misses] = (
            hashes[misses],
            ordinary_sizes - toxic_sizes,
        )
        self._remembered[slots[misses]] = entries[misses]
        return entries["saving"]

    @cached_property
    def _remembered(self) -> np.ndarray:
        return np.zeros(_WORD_CACHE_SIZE, [("hash", np.uint64), ("saving", np.int32)])

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        # Toxic text is mostly ordinary words, so both compressors include the ordinary dictionary. Those words then
        # compress equally well with either, making a single insult detectable within its window.
        return [
            _build_compressor(self.ordinary + suffix)
            for suffix in (bytes(len(self.toxic)), self.toxic)
        ]

    def __reduce__(self) -> tuple:
        return CompressionDictionaries, (self.ordinary, self.toxic, self.window_words)


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and their calibration parameters.

    ``log_odds`` maps each compression gain to a window's toxicity log-odds; its zero crossing is the window threshold.
    ``weights`` are logistic coefficients that map a text's features to a probability, so the text threshold is 0.5.
    Longer texts need stronger evidence, but the length feature is clipped to ``lengths``, its range during calibration.
    """

    dictionaries: CompressionDictionaries
    log_odds: np.ndarray
    weights: np.ndarray
    lengths: tuple[float, float]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features = _compute_calibration_features(
            self.dictionaries, self.log_odds, texts
        )
        features[:, 2] = features[:, 2].clip(*self.lengths)
        return logistic(features @ self.weights)

    def score(self, spark: SparkSession) -> Column:
        """Return an expression for the toxicity probability of the ``text`` column."""
        model = WorkerBroadcast(spark, self)
        return apply_text_udf(
            lambda texts: pa.array(model.value.probabilities(texts)), "double"
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    window_words: int = 8,
    max_toxic: int = 2_500,
    max_ordinary: int = 7_500,
) -> ToxicityModel:
    """Train and calibrate on at most ``max_toxic`` documents labelled 1 and ``max_ordinary`` labelled 0.

    ``labels`` has ``doc_id`` and ``label`` columns. The dictionaries are trained on three quarters of the sample, and
    the thresholds are calibrated on the rest, reweighted to the original class distribution. Null labels and labels
    with no matching document are ignored. Duplicate ids resolve to the highest label and the lexicographically greatest
    text. Without toxic examples, every text scores below 0.5.
    """
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    valid_labels = checkpoint(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    class_sizes = np.array(
        valid_labels.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )
    sampled_labels = sample_by_id_hash(
        valid_labels.filter("label = 0"), max_ordinary
    ).union(sample_by_id_hash(valid_labels.filter("label = 1"), max_toxic))
    sample = (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    sample = checkpoint(
        sample.withColumn("calibrates", F.expr("pmod(xxhash64(text), 4) = 0"))
    )

    dictionaries = _train_dictionaries(sample.filter("NOT calibrates"), window_words)
    broadcast_dicts = WorkerBroadcast(docs.sparkSession, dictionaries)
    log_odds = _fit_window_log_odds(sample.filter("calibrates"), broadcast_dicts)
    features_col = apply_text_udf(
        lambda texts: pa.array(
            list(_compute_calibration_features(broadcast_dicts.value, log_odds, texts))
        ),
        "array<double>",
    )
    rows = sorted(sample.filter("calibrates").select("label", features_col).collect())
    targets = np.array([row[0] for row in rows], int)
    features = np.array([row[1] for row in rows]).reshape(-1, 3)
    length_range = min(features[:, 2], default=0), max(features[:, 2], default=0)
    return ToxicityModel(
        dictionaries, log_odds, _calibrate(features, targets, class_sizes), length_range
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (the toxicity probability) for every row, without a shuffle.

    Every window is compressed and the score is based on the most toxic span, so a long text can't dilute an insult.
    Null or blank text has no windows and gets the baseline score. Identical texts score the same regardless of id,
    including null ids. Other columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        F.col("doc_id").cast("bigint"), model.score(docs.sparkSession).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(model.score(docs.sparkSession) < threshold)


def _train_dictionaries(
    sample: DataFrame, window_words: int
) -> CompressionDictionaries:
    words = sample.select(
        "label",
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0).alias("words"),
    )
    words = checkpoint(words)
    starts = f"sequence(1, size(words) + 1, {window_words})"
    windows = f"explode(transform({starts}, start -> concat_ws(' ', slice(words, start, {window_words})))) AS excerpt"
    ordinary_df = (
        words.filter("label = 0")
        .selectExpr(windows)
        .selectExpr("excerpt", "xxhash64(excerpt) AS draw")
    )
    toxic_df = _find_discriminative_words(words).selectExpr(
        "word", "explode(sequence(1, least(toxic, 20))) AS copy"
    )
    toxic_df = toxic_df.selectExpr(
        "word AS excerpt", "struct(copy, xxhash64(word, copy)) AS draw"
    )
    return CompressionDictionaries(
        _train_zstd_dictionary(ordinary_df, _ORDINARY_BYTES),
        _train_zstd_dictionary(toxic_df, _TOXIC_BYTES),
        window_words,
    )


def _find_discriminative_words(words: DataFrame) -> DataFrame:
    """Find the words that distinguish toxic documents, since labels are per document and most words are benign.

    A word is counted once per distinct preceding word, so duplicate documents don't inflate the counts. Words are
    tested both whole and by their stems, which generalizes to rare forms. If none is significant, as with very small
    samples, falls back to all words that meet the frequency ratio.
    """
    bigrams = words.selectExpr(
        "label",
        "inline(transform(words, (word, at) -> (word AS word, hash(get(words, at - 1)))))",
    )
    count_exprs = [
        F.expr("count_if(label = 1) AS toxic"),
        F.expr("count_if(label = 0) AS ordinary"),
    ]
    word_counts = checkpoint(
        bigrams.distinct()
        .groupBy("word")
        .agg(*count_exprs)
        .filter(F.length("word") <= _EXCERPT_CHARS)
    )
    n_toxic, n_ordinary = (
        total or 1
        for total in word_counts.selectExpr("sum(toxic)", "sum(ordinary)").first()
    )
    is_overrepresented = (
        F.col("toxic") / n_toxic >= _CONTRAST * F.col("ordinary") / n_ordinary
    )
    is_significant = F.col("toxic") >= math.log(_CHANCE) / math.log(
        n_toxic / (n_toxic + n_ordinary)
    )

    padded_word = F.concat("word", F.lit(" "))
    stems = F.array_distinct(
        F.array(
            padded_word,
            *(F.substring(padded_word, 1, length) for length in _STEM_LENGTHS),
        )
    )
    stemmed = word_counts.withColumn("stem", F.explode(stems))
    stem_counts = stemmed.groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")
    )
    toxic_stems = stem_counts.filter(is_overrepresented & is_significant).select("stem")
    toxic_words = skew_aware_join(
        stemmed.filter(is_overrepresented), toxic_stems, ["stem"], "left_semi"
    ).select("word", "toxic")
    toxic_words = checkpoint(toxic_words.distinct())
    return (
        word_counts.filter(is_overrepresented) if toxic_words.isEmpty() else toxic_words
    )


def _train_zstd_dictionary(excerpts: DataFrame, size: int) -> bytes:
    """Train a dictionary of ``size`` bytes, or return the concatenated distinct excerpts if they already fit."""
    sampled_df = (
        excerpts.filter(F.length("excerpt").between(1, _EXCERPT_CHARS))
        .orderBy("draw")
        .limit(_EXCERPTS)
    )
    samples = [
        f" {row.excerpt} ".encode() for row in sampled_df.select("excerpt").collect()
    ]
    content = b"".join(dict.fromkeys(samples))
    return (
        content
        if len(content) <= size
        else zstandard.train_dictionary(size, samples, k=64, d=6).as_bytes()
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS)
    dictionary = zstandard.ZstdCompressionDict(
        bytes(8) + content + bytes(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _fit_window_log_odds(
    sample: DataFrame, dictionaries: WorkerBroadcast
) -> np.ndarray:
    gains = apply_text_udf(
        lambda texts: pa.array(dictionaries.value.savings(texts)), "array<long>"
    )
    counts = np.full((2, _MAX_COMPRESSION_GAIN + 1), 0.5)
    for label, gain, n in (
        sample.select("label", F.explode(gains))
        .groupBy("label", "col")
        .count()
        .collect()
    ):
        counts[label, gain] += n
    ordinary_log_probs, toxic_log_probs = np.log(
        counts / counts.sum(axis=1, keepdims=True)
    )
    return np.maximum.accumulate(toxic_log_probs - ordinary_log_probs)


def _compute_calibration_features(
    dictionaries: CompressionDictionaries, log_odds: np.ndarray, texts: pa.Array
) -> np.ndarray:
    """Return per-text features: intercept, log1p(maximum subarray sum of window log-odds) and log1p(window count)."""
    features = np.ones((len(texts), 3))
    for row, gains in zip(features, dictionaries.savings(texts)):
        prefix_sums = np.concatenate([[0], np.cumsum(log_odds[gains])])
        row[1:] = math.log1p(
            (prefix_sums - np.minimum.accumulate(prefix_sums)).max()
        ), math.log(len(prefix_sums))
    return features


def _calibrate(
    features: np.ndarray,
    targets: np.ndarray,
    class_sizes: np.ndarray,
    ridge: float = 0.02,
) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps. Ridge shrinkage keeps small samples near the class prior.

    Length alone must never raise the score, so the model is refitted without it if a small sample gives it a positive
    coefficient.
    """
    prior = (class_sizes[1] + 0.5) / (class_sizes.sum() + 2)
    sample_weights = (np.array([1 - prior, prior]) * len(targets))[
        targets
    ] / np.bincount(targets, minlength=2)[targets]
    weights = prior_weights = np.array([math.log(prior / (1 - prior)), 0, 0])
    for _ in range(100):
        probs = logistic(features @ weights)
        gradient = features.T @ (sample_weights * (probs - targets)) + ridge * (
            weights - prior_weights
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + ridge * np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1, np.abs(step).max())
    return (
        _calibrate(features * [1, 1, 0], targets, class_sizes, ridge)
        if weights[2] > 0
        else weights
    )
