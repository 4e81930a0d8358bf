"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tamiz.functions.sql import all_not_null, all_of, ident
from tamiz.runtime import checkpoint

BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_CELL = 16


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join on the shared ``keys`` in a way that lets adaptive query execution (AQE) split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing downstream relies
    on the join's partitioning. A table just aggregated by the same keys prevents this. Null-safe equality partitions
    on different expressions, which forces a separate shuffle on each side of the join.
    """
    if not nulls_match:
        table = table.filter(all_not_null(keys))
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    condition = all_of(f"{ident(key)} <=> {alias}" for key, alias in aliases.items())
    return rows.join(table.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join to a lookup table, such as per-group statistics, broadcasting it when small to avoid shuffling ``rows``.

    The table is checkpointed and its size estimated first. Above ``BROADCAST_BYTES``, a shuffle join is used instead.
    """
    return skew_aware_join(
        rows, broadcast_if_small(checkpoint(table)), keys, how, nulls_match
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its estimated size is at most ``BROADCAST_BYTES``."""
    row_bytes_expr = " + ".join(_estimate_cell_bytes(field) for field in df.schema)
    size_bytes = df.selectExpr(f"coalesce(sum({row_bytes_expr}), 0)").first()[0]
    return F.broadcast(df) if size_bytes <= BROADCAST_BYTES else df


def _estimate_cell_bytes(field: StructField) -> str:
    if isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, (StringType, BinaryType)
    ):
        return f"{_BYTES_PER_CELL}L"
    return (
        f"{_BYTES_PER_CELL}L + coalesce(octet_length(string({ident(field.name)})), 0)"
    )
