"""Stratified hold-out splits, folds and class weights."""

from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tamiz.functions.sql import (
    with_columns,
    case_when,
    ident,
    literal,
    map_lookup,
    aliased_columns,
)
from tamiz.models.patterns import row_weight
from tamiz.operators.ordering import with_row_numbers
from tamiz.runtime import checkpoint, collect_bounded, create_small_df

MAX_CLASSES = 100

# Number of leading hash bits used for bucketing. Hashes are uniform, so a class's buckets are about equal in size.
_BUCKET_BITS = 12


def stratified_split(
    df: DataFrame,
    label: str,
    key: str,
    train_fraction: float,
    seed: int,
    folds: int | None = None,
) -> DataFrame:
    """Add ``split_name``, assigning exactly ``ceil(train_fraction * n)`` of each class's n rows to ``train``.

    If ``folds`` is set, training rows also get a 1-based ``fold``; within a class, fold sizes differ by at most 1.

    Rows are ordered by a seeded hash of their unique ``key``, so the split is independent of partitioning and row
    order. Fold boundaries are computed from the label and key alone and applied as a projection, so ``df`` is not
    shuffled. Computing them takes two passes, so materialise ``df`` first if its label is expensive to compute.
    """
    hash_expr = f"xxhash64({seed}L, {ident(key)})"
    hashed_df = df.select(
        *aliased_columns(label=ident(label), key=ident(key), draw=hash_expr)
    )

    def build_boundary_condition(boundary: Row) -> str:
        within_boundary = f"{hash_expr} < {boundary.draw} OR {hash_expr} = {boundary.draw} AND {ident(key)} <= {literal(boundary.key)}"
        return f"{ident(label)} <=> {literal(boundary.label)} AND ({within_boundary})"

    boundaries = _find_fold_boundaries(
        hashed_df, Fraction(train_fraction).limit_denominator(10_000), folds or 1
    )
    fold_expr = f"int({case_when((build_boundary_condition(boundary), literal(boundary.fold)) for boundary in boundaries)})"
    return with_columns(
        df,
        {
            "split_name": f"if({fold_expr} IS NULL, 'test', 'train')",
            **({"fold": fold_expr} if folds else {}),
        },
    )


def with_balanced_weights(
    df: DataFrame, label: str, output_col: str = "class_weight", among: str = "TRUE"
) -> DataFrame:
    """Add class weights so that every class has the same total weight over the rows matching ``among``."""
    size_expr = f"sum({row_weight(df)})"
    class_sizes_df = (
        df.filter(among)
        .filter(f"{ident(label)} IS NOT NULL")
        .groupBy(ident(label))
        .agg(*aliased_columns(_size=size_expr))
    )
    sizes = dict(
        collect_bounded(class_sizes_df, MAX_CLASSES, f"classes in column {label}")
    )
    weights = {
        value: sum(sizes.values()) / (len(sizes) * size)
        for value, size in sizes.items()
    }
    return with_columns(
        df, {output_col: f"double({map_lookup(ident(label), weights)})"}
    )


def _find_fold_boundaries(
    hashed_df: DataFrame, train_fraction: Fraction, folds: int
) -> list[Row]:
    """Find each fold's last row in hash order: locate its bucket from the bucket counts, then rank within it."""
    hashed_df = with_columns(hashed_df, bucket=f"shiftright(draw, {64 - _BUCKET_BITS})")
    buckets_df = with_columns(
        hashed_df.groupBy("label", "bucket").agg(*aliased_columns(n="count(*)")),
        earlier="sum(n) OVER (PARTITION BY label ORDER BY bucket) - n",
        training=_ceil_div(
            f"sum(n) OVER (PARTITION BY label) * {train_fraction.numerator}",
            train_fraction.denominator,
        ),
    )
    fold_ends_df = buckets_df.selectExpr("*", f"explode(sequence(1, {folds})) AS fold")
    fold_ends_df = with_columns(
        fold_ends_df, place=f"{_ceil_div('training * fold', folds)} - earlier"
    ).filter("place BETWEEN 1 AND n")
    fold_ends_df = fold_ends_df.select("label", "bucket", "fold", "place")
    targets_df = create_small_df(
        hashed_df.sparkSession,
        collect_bounded(fold_ends_df, MAX_CLASSES * folds, "class folds"),
        fold_ends_df.schema,
    )
    targets_df = F.broadcast(targets_df.withColumnRenamed("label", "wanted_label"))
    candidates_df = checkpoint(
        hashed_df.join(targets_df, "bucket").filter("label <=> wanted_label")
    )
    ranked_df = with_row_numbers(
        candidates_df, ["draw", "key"], "number", by=["label", "fold"]
    )
    return sorted(
        ranked_df.filter("number = place").collect(), key=lambda row: row.fold
    )


def _ceil_div(dividend: str, divisor: int) -> str:
    return f"(({dividend} + {divisor - 1}) DIV {divisor})"
