"""Airline passenger survey jobs: cleaning, exploratory analysis and satisfaction drivers."""

from tamiz.plans.flights.cleaning import survey_clean, survey_cleaning_funnel
from tamiz.plans.flights.exploration import (
    survey_boxplots,
    survey_density_histograms,
    survey_describe,
    survey_first_rows,
    survey_kernel_density,
    survey_level_counts,
)
from tamiz.plans.flights.satisfaction import (
    satisfaction_drivers,
    satisfaction_logistic_fit,
    satisfaction_rates_stream,
    survey_rating_auc,
    survey_satisfaction_crosstabs,
    survey_satisfaction_pivot,
    survey_service_correlations,
)

__all__ = [
    "satisfaction_drivers",
    "satisfaction_logistic_fit",
    "satisfaction_rates_stream",
    "survey_boxplots",
    "survey_clean",
    "survey_cleaning_funnel",
    "survey_density_histograms",
    "survey_describe",
    "survey_first_rows",
    "survey_kernel_density",
    "survey_level_counts",
    "survey_rating_auc",
    "survey_satisfaction_crosstabs",
    "survey_satisfaction_pivot",
    "survey_service_correlations",
]
