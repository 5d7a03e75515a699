"""Retraining policy for served models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Critical value of the Kolmogorov distribution at the 5% significance level.
KS_CRITICAL_VALUE = 1.358


@dataclass(frozen=True)
class RetrainPolicy:
    """Trigger retraining on model age, input drift or relative error growth.

    With billions of rows any difference is statistically significant, so ``least_drift`` sets the
    minimum KS statistic that justifies retraining.
    """

    max_age_days: int = 30
    max_error_growth: float = 1.1
    least_drift: float = 0.0

    def decide(self, metrics: DataFrame) -> DataFrame:
        """Add a flag per trigger (false if its metric is null) and ``retrain``, which is true if any flag is set.

        Requires the columns ``age_days``, ``first_rmse``, ``last_rmse``, ``ks_statistic`` and
        ``effective_rows`` (the KS test's effective sample size, dropped from the output).
        """
        ks_statistic = F.col("ks_statistic")
        triggers = {
            "by_age": F.col("age_days") >= self.max_age_days,
            "by_drift": (ks_statistic * F.sqrt("effective_rows") > KS_CRITICAL_VALUE)
            & (ks_statistic >= self.least_drift),
            "by_error": F.col("last_rmse")
            > self.max_error_growth * F.col("first_rmse"),
        }
        flagged = (
            metrics.withColumns(triggers)
            .fillna(False, list(triggers))
            .drop("effective_rows")
        )
        return flagged.withColumn("retrain", F.greatest(*triggers))
