"""Profiling, cleaning and encoding jobs for the case register of a social services office."""

from tamiz.plans.cases.cleaning import case_csv_handoff, case_register_clean
from tamiz.plans.cases.encoding import (
    case_features,
    case_indicator_totals,
    case_zone_lookup,
)
from tamiz.plans.cases.profile import (
    case_distinct_values,
    case_evidence_by_cohort,
    case_expiry_by_month,
    case_expiry_text_values,
    case_flag_total_check,
    case_frequency_tables,
    case_label_contradictions,
    case_low_information_columns,
    case_register_profile,
    case_top_values,
    case_violence_totals,
)

__all__ = [
    "case_csv_handoff",
    "case_distinct_values",
    "case_evidence_by_cohort",
    "case_expiry_by_month",
    "case_expiry_text_values",
    "case_features",
    "case_flag_total_check",
    "case_frequency_tables",
    "case_indicator_totals",
    "case_label_contradictions",
    "case_low_information_columns",
    "case_register_clean",
    "case_register_profile",
    "case_top_values",
    "case_violence_totals",
    "case_zone_lookup",
]
