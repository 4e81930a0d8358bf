"""Deduplication of training rows with frequency weights.

Indicator features have a bounded number of distinct combinations, regardless of row count. Fitting on those
combinations, weighted by their counts, gives the same model at a cost that no longer grows with the table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tamiz.functions.sql import quote_identifiers, aliased_columns
from tamiz.runtime import checkpoint

COUNT_COL = "n_merged_rows"


def deduplicate_with_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Checkpoint the distinct combinations of ``cols``, with the original row count of each in ``COUNT_COL``."""
    return checkpoint(
        df.groupBy(*quote_identifiers(cols)).agg(
            *aliased_columns({COUNT_COL: f"sum({row_weight(df)})"})
        )
    )


def row_weight(df: DataFrame) -> str:
    """Return the SQL expression for a row's frequency weight: ``COUNT_COL`` if present, otherwise 1."""
    return COUNT_COL if COUNT_COL in df.columns else "1L"
