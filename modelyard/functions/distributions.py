"""Survival functions (upper-tail probabilities) for the drift tests."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.numeric import total


def kolmogorov_sf(x: Column) -> Column:
    """Compute the survival function of the limiting Kolmogorov distribution.

    Uses two series expansions, one that converges quickly below 1 and one above. Five terms of either
    reach double precision.
    """
    term_indices = range(1, 6)
    small_x_series = total(
        F.exp(-(((2 * k - 1) * math.pi) ** 2) / 8 / F.pow(x, 2)) for k in term_indices
    )
    large_x_series = total(
        2 * (-1) ** (k - 1) * F.exp(-2 * k * k * F.pow(x, 2)) for k in term_indices
    )
    return (
        F.when(x < 0.1, 1.0)
        .when(x < 1, 1 - math.sqrt(2 * math.pi) / x * small_x_series)
        .otherwise(large_x_series)
    )


def chi_square_sf(statistic: Column, dof: Column) -> Column:
    """Compute the chi-square survival function, or 1 for zero degrees of freedom.

    Spark SQL has no incomplete gamma function, so this calls the one in Commons Math, which is
    part of every Spark distribution.
    """
    gamma_tail = F.reflect(
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        (dof / 2).cast("double"),
        (statistic / 2).cast("double"),
    )
    return F.when(
        statistic.isNotNull(), F.when(dof > 0, gamma_tail.cast("double")).otherwise(1.0)
    )
