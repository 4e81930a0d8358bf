"""Early-warning alerts: models that identify cases in which a complaint is unlikely to be filed."""

from tamiz.plans.alerts.comparison import (
    alert_boosted_scores,
    alert_boosted_tuning,
    alert_feature_selection,
    alert_model_choice,
    alert_tuned_scores,
)
from tamiz.plans.alerts.ridge import (
    alert_bias_audit,
    alert_ridge_fit,
    case_alert_run,
    case_alert_stream,
    workbook_case_alerts,
)
from tamiz.plans.alerts.training_data import alert_model_table, alert_split_and_weights

__all__ = [
    "alert_bias_audit",
    "alert_boosted_scores",
    "alert_boosted_tuning",
    "alert_feature_selection",
    "alert_model_choice",
    "alert_model_table",
    "alert_ridge_fit",
    "alert_split_and_weights",
    "alert_tuned_scores",
    "case_alert_run",
    "case_alert_stream",
    "workbook_case_alerts",
]
