"""Feature engineering, splitting and sampling jobs for shop users."""

from modelyard.plans.users.dataset import (
    users_csv_round_trip,
    users_describe,
    users_measure_histograms,
)
from modelyard.plans.users.features import (
    users_binary_encode,
    users_derived_features,
    users_impute_and_scale,
    users_one_hot,
)
from modelyard.plans.users.sampling import (
    users_inject_nulls,
    users_random_split,
    users_stratified_folds,
    users_weighted_assignment,
)

__all__ = [
    "users_binary_encode",
    "users_csv_round_trip",
    "users_derived_features",
    "users_describe",
    "users_impute_and_scale",
    "users_inject_nulls",
    "users_measure_histograms",
    "users_one_hot",
    "users_random_split",
    "users_stratified_folds",
    "users_weighted_assignment",
]
