"""Analysis of body fat in relation to height and circumference measurements."""

from tamiz.plans.body.study import (
    body_boxplots,
    body_correlations,
    body_density_histograms,
    body_fat_estimates,
    body_fat_study,
    body_histograms,
    body_incomplete_rows,
    body_kernel_density,
    body_long_table,
    body_outlier_rows,
    body_quartiles_approx,
    body_trend_lines,
)

__all__ = [
    "body_boxplots",
    "body_correlations",
    "body_density_histograms",
    "body_fat_estimates",
    "body_fat_study",
    "body_histograms",
    "body_incomplete_rows",
    "body_kernel_density",
    "body_long_table",
    "body_outlier_rows",
    "body_quartiles_approx",
    "body_trend_lines",
]
