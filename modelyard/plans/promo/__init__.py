"""Training and evaluation of shop user classifiers."""

from modelyard.plans.promo.evaluation import (
    promo_best_threshold,
    promo_calibration_report,
    promo_confusion_matrix,
    promo_roc_auc,
    promo_threshold_report,
)
from modelyard.plans.promo.training import (
    device_classifier_runs,
    promo_classifier_training,
    promo_cross_validation,
    promo_forest_grid_search,
)

__all__ = [
    "device_classifier_runs",
    "promo_best_threshold",
    "promo_calibration_report",
    "promo_classifier_training",
    "promo_confusion_matrix",
    "promo_cross_validation",
    "promo_forest_grid_search",
    "promo_roc_auc",
    "promo_threshold_report",
]
