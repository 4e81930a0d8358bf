"""A study of myopia in children: logistic models, their diagnostics, and a comparison with naive Bayes."""

from tamiz.plans.myopia.classifiers import (
    myopia_auc_approx,
    myopia_confusion_report,
    myopia_holdout_report,
    myopia_holdout_scores,
    myopia_naive_bayes,
    myopia_roc_curves,
)
from tamiz.plans.myopia.regression import (
    myopia_deviance_table,
    myopia_hosmer_lemeshow,
    myopia_influence,
    myopia_leverage_cooks,
    myopia_logistic_fit,
    myopia_stepwise,
    myopia_variance_inflation,
)
from tamiz.plans.myopia.study import (
    myopia_boxplots,
    myopia_by_mother,
    myopia_class_density,
    myopia_density_histograms,
    myopia_kernel_density,
    myopia_model_study,
    myopia_pair_correlations,
)

__all__ = [
    "myopia_auc_approx",
    "myopia_boxplots",
    "myopia_by_mother",
    "myopia_class_density",
    "myopia_confusion_report",
    "myopia_density_histograms",
    "myopia_deviance_table",
    "myopia_holdout_report",
    "myopia_holdout_scores",
    "myopia_hosmer_lemeshow",
    "myopia_influence",
    "myopia_kernel_density",
    "myopia_leverage_cooks",
    "myopia_logistic_fit",
    "myopia_model_study",
    "myopia_naive_bayes",
    "myopia_pair_correlations",
    "myopia_roc_curves",
    "myopia_stepwise",
    "myopia_variance_inflation",
]
