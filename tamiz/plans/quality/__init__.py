"""Data quality checks that run across the raw tables before analysis."""

from tamiz.plans.quality.checks import (
    distinct_counts_approx,
    duplicate_and_missing_counts,
    frequent_values_approx,
    study_table_profiles,
)

__all__ = [
    "distinct_counts_approx",
    "duplicate_and_missing_counts",
    "frequent_values_approx",
    "study_table_profiles",
]
