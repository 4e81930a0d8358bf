"""Eye exam preprocessing and model fitting for the myopia study."""

from pyspark.sql import DataFrame, SparkSession

from tamiz.models.logistic import (
    LogisticFit,
    EliminationStep,
    fit_logistic_regression,
    stepwise_backward,
)
from tamiz.models.naive_bayes import NaiveBayes, naive_bayes
from tamiz.models.split import stratified_split
from tamiz.operators.cleaning import map_values
from tamiz.operators.selection import drop_null_rows
from tamiz.plans.tables import EYE_EXAMS
from tamiz.runtime import run_concurrently
from tamiz.sources.paths import CandidatePaths

TARGET = "myopic"
YES_NO = {"Si": 1, "No": 0}
MEASURES = EYE_EXAMS.of_type("double")

# The chosen model keeps only one of the three eye length measures because they are nearly collinear.
MODEL_FEATURES = {"full": ["ma", *MEASURES], "chosen": ["spheq", "al", "sporthr", "ma"]}

SEED = 666
TRAIN_FRACTION = 0.7


def encode_exams(raw_df: DataFrame) -> DataFrame:
    """Add the 0/1 target and encode maternal myopia as 0/1. Values other than ``Si`` and ``No`` become null."""
    return map_values(map_values(raw_df, "mio", YES_NO, TARGET), "ma", YES_NO, "ma")


def get_usable_exams(raw_df: DataFrame) -> DataFrame:
    """Encode the exams and drop rows missing the target, maternal myopia or any of the six measures."""
    return drop_null_rows(encode_exams(raw_df), [TARGET, "ma", *MEASURES])


def read_usable_exams(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Read the eye exams table and apply ``get_usable_exams``."""
    return get_usable_exams(EYE_EXAMS.read(spark, data_dir))


def split_exams(usable: DataFrame) -> DataFrame:
    """Apply a stratified split, marking 70% of each class as ``train`` and the rest as ``test``."""
    return stratified_split(usable, TARGET, "row_no", TRAIN_FRACTION, SEED)


def eliminate_terms(usable: DataFrame) -> list[EliminationStep]:
    """Run backward elimination from the full model."""
    return stepwise_backward(
        usable, TARGET, {name: [name] for name in MODEL_FEATURES["full"]}
    )


def fit_chosen_model(usable: DataFrame) -> LogisticFit | None:
    """Fit the chosen logistic model."""
    return fit_logistic_regression(usable, TARGET, MODEL_FEATURES["chosen"])


def fit_bayes(usable: DataFrame) -> NaiveBayes | None:
    """Fit naive Bayes on the six measures and maternal myopia."""
    return naive_bayes(usable, TARGET, MEASURES, {"ma": list(YES_NO.values())})


def fit_classifiers(usable: DataFrame) -> dict[str, str]:
    """Fit ``logistic`` and ``naive_bayes`` and return the probability expression for each successful fit."""
    tasks = {
        "logistic": lambda: fit_chosen_model(usable),
        "naive_bayes": lambda: fit_bayes(usable),
    }
    return {
        name: model.probability()
        for name, model in run_concurrently(usable.sparkSession, tasks).items()
        if model
    }
