"""Drift tests that compare current samples with a baseline distribution.

Every test takes value counts (``value`` and ``n``; see ``reshape.value_counts``). The ``on`` columns
identify a baseline, e.g. feature. ``on`` and ``by`` together identify a current sample, e.g. feature
and month, and the output has one row per current sample. Null values are excluded; a metric is null
if that leaves either side empty.

Baselines are never replicated per sample, so the cost is linear in the input regardless of how many
samples share a baseline. The optional ``large`` argument lists the baselines with too many values for
a single task, which lets all others skip a shuffle (see ``ordering.with_running_totals``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.distributions import chi_square_sf, kolmogorov_sf
from modelyard.functions.lattice import exact_ks_tail
from modelyard.functions.numeric import bin_index, percent
from modelyard.operators.joins import LookupTable, join_null_safe
from modelyard.operators.ordering import with_running_min, with_running_totals
from modelyard.operators.quantiles import quantile_bins
from modelyard.operators.reshape import aggregate_columns
from modelyard.session import checkpoint

SIGNIFICANCE = 0.05
PSI_BINS = 10
KS_METHODS = ("limiting", "exact")

# P-values below the minimum are reported as 0; PSI bin proportions below the minimum are clipped to it.
_MIN_P_VALUE = 1e-9
_MIN_PROPORTION = 0.0001

_FEATURE_KEY = ("feature",)


def ks_test(
    baseline: DataFrame,
    current: DataFrame,
    by: Sequence[str] = (),
    on: Sequence[str] = _FEATURE_KEY,
    method: str = "limiting",
    large: DataFrame | None = None,
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov statistic and its 'limiting' or 'exact' p-value.

    A sample's CDF is furthest above the baseline's at one of the sample's values, and furthest below just
    before one. A shared baseline's CDF therefore only needs to be evaluated at the samples' values.

    The exact p-value depends only on the two sample sizes and the statistic. It costs tens of microseconds per
    value of the smaller sample, regardless of the size of the larger one. Tests are evaluated in parallel.
    """
    if method not in KS_METHODS:
        raise ValueError(
            f"The method must be one of {', '.join(KS_METHODS)}: {method!r}"
        )
    sample_keys = [*by, *on]
    weight = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    zero = F.lit(0)
    reference = baseline.select(
        *on, "value", weight.alias("base"), zero.alias("n"), F.lit(False).alias("own")
    )
    combined = reference.union(current.select(*on, "value", zero, weight, F.lit(True)))
    in_current = F.bool_or("own").alias("own")

    def cdf_at(name: str) -> Column:
        return F.try_divide(f"{name}_so_far", f"{name}_total")

    def cdf_before(name: str) -> Column:
        return F.try_divide(F.col(f"{name}_so_far") - F.col(name), f"{name}_total")

    if by:
        baseline_counts = combined.groupBy(*on, "value").agg(
            F.sum("base").alias("base"), in_current
        )
        cumulative = join_null_safe(
            with_running_totals(
                current.select(*sample_keys, "value", weight.alias("n")),
                sample_keys,
                ["value"],
                "n",
                large=large,
            ),
            with_running_totals(
                baseline_counts, on, ["value"], "base", large=large
            ).filter("own"),
            [*on, "value"],
        )
        gap = F.greatest(
            cdf_at("n") - cdf_at("base"), cdf_before("base") - cdf_before("n")
        )
    else:
        # With one sample per baseline, a single pass computes both running totals. Tied values share a window
        # frame, so the two sides don't need to be aggregated by value first.
        cumulative = with_running_totals(
            combined, on, ["value"], "base", "n", with_ties=True, large=large
        )
        gap = F.abs(cdf_at("n") - cdf_at("base"))

    def max_per_sample(expr: Column, name: str) -> DataFrame:
        sizes = F.max("base_total").alias("reference_rows"), F.max("n_total").alias(
            "current_rows"
        )
        return (
            cumulative.groupBy(*sample_keys)
            .agg(*sizes, F.max(expr).alias(name), in_current)
            .filter("own")
            .drop("own")
        )

    if method == "exact":
        return _with_exact_ks_result(
            max_per_sample(_scaled_cdf_gap(just_before=bool(by)), "_gap")
        )
    scaled = max_per_sample(gap, "statistic").withColumn(
        "_scaled", F.col("statistic") * F.sqrt(effective_sample_size())
    )
    return _with_test_result(scaled, kolmogorov_sf(F.col("_scaled"))).drop("_scaled")


def effective_sample_size() -> Column:
    """Return the effective sample size of a two-sample test, ``n * m / (n + m)``."""
    n = F.col("reference_rows").cast("double")
    m = F.col("current_rows")
    return F.try_divide(n * m, n + m)


def with_q_values(tests: DataFrame, family: Sequence[str] = ()) -> DataFrame:
    """Add ``q_value``, the ``p_value`` adjusted within its family of tests (Benjamini and Hochberg, 1995).

    Thresholding q-values at a given rate bounds the false discovery rate by that rate, provided the tests are
    independent or positively dependent. Tied p-values get the same q-value. A null p-value gets a null q-value
    and isn't counted as a test. Sorting is distributed, so a family doesn't have to fit in a single task.
    """
    tests = checkpoint(tests)
    keys = [*family, "p_value"]
    ranked = with_running_totals(
        tests.dropna(subset="p_value").groupBy(*keys).count(),
        family,
        ["p_value"],
        "count",
    )
    scaled = ranked.select(
        *keys,
        (F.col("p_value") * (F.col("count_total") / F.col("count_so_far"))).alias(
            "_scaled"
        ),
    )
    adjusted = with_running_min(
        scaled, family, [F.desc("p_value")], "_scaled", "q_value"
    )
    return LookupTable(adjusted.drop("_scaled")).attach(tests, keys)


def chi_square_test(
    baseline: DataFrame,
    current: DataFrame,
    by: Sequence[str] = (),
    on: Sequence[str] = _FEATURE_KEY,
) -> DataFrame:
    """Run Pearson's chi-square test of homogeneity over both sides' categories, without continuity correction."""
    n = F.col("reference_rows").cast("double")
    m = F.col("current_rows").cast("double")
    baseline_count = F.col("base")
    current_count = F.col("n")
    sums = _sum_over_categories(
        baseline,
        current,
        by,
        on,
        F.pow(baseline_count * m - current_count * n, 2)
        / (baseline_count + current_count),
    )
    statistic = F.try_divide(F.col("terms") + F.col("unmatched") * m * m, n * m)
    stats_df = sums.withColumn("statistic", statistic).drop("terms", "unmatched")
    return _with_test_result(
        stats_df, chi_square_sf(F.col("statistic"), F.col("categories") - 1)
    )


def jensen_shannon(
    baseline: DataFrame,
    current: DataFrame,
    by: Sequence[str] = (),
    on: Sequence[str] = _FEATURE_KEY,
) -> DataFrame:
    """Compute the Jensen-Shannon ``divergence`` in nats: 0 for identical distributions, ln 2 for disjoint ones."""
    p = F.try_divide("base", "reference_rows")
    q = F.try_divide("n", "current_rows")

    def kl_term(proportion: Column) -> Column:
        return F.when(
            proportion > 0, proportion * F.ln(2 * proportion / (p + q))
        ).otherwise(0.0)

    sums = _sum_over_categories(baseline, current, by, on, kl_term(p) + kl_term(q))
    divergence = (
        F.col("terms") + F.try_divide("unmatched", "reference_rows") * math.log(2)
    ) / 2
    clipped = (
        F.when(divergence < 0, 0.0)
        .when(divergence > math.log(2), math.log(2))
        .otherwise(divergence)
    )
    return sums.select(*by, *on, "categories", clipped.alias("divergence"))


def population_stability(
    baseline: DataFrame,
    current: DataFrame,
    by: Sequence[str] = (),
    on: Sequence[str] = _FEATURE_KEY,
    bins: int = PSI_BINS,
    large: DataFrame | None = None,
) -> DataFrame:
    """Return the population stability index ``psi`` and the bin counts, using the baseline's quantile bins."""
    baseline_bins = LookupTable(
        quantile_bins(baseline, on, bins, large).withColumnRenamed(
            "counts", "reference_counts"
        )
    )
    bin_id = bin_index(F.col("value"), (F.col("edges")[k] for k in range(bins - 1)))
    psi_df = (
        baseline_bins.attach(current, on)
        .groupBy(*by, *on, "reference_counts")
        .agg(bin_counts(bin_id, F.col("n"), bins).alias("current_counts"))
        .withColumn(
            "psi", psi_from_counts(F.col("reference_counts"), F.col("current_counts"))
        )
    )
    count_columns = ("reference_counts", "current_counts")
    masked_counts = (
        F.when(F.col("psi").isNotNull(), F.col(name)).alias(name)
        for name in count_columns
    )
    return psi_df.select(*by, *on, *masked_counts, "psi")


def bin_counts(bin_id: Column, weight: Column, bins: int) -> Column:
    """Return an aggregate expression for the array of total weights per bin."""
    return F.array(
        *(F.sum(F.when(bin_id == k, weight).otherwise(0)) for k in range(bins))
    )


def psi_from_counts(expected_counts: Column, observed_counts: Column) -> Column:
    """Compute the population stability index from two arrays of bin counts; null if either sums to zero."""

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    def to_proportions(counts: Column) -> Column:
        total = array_sum(counts)
        return F.when(
            total > 0,
            F.transform(
                counts, lambda n: F.greatest(n / total, F.lit(_MIN_PROPORTION))
            ),
        )

    expected = to_proportions(expected_counts)
    observed = to_proportions(observed_counts)
    return array_sum(F.zip_with(expected, observed, lambda e, o: (o - e) * F.ln(o / e)))


def moment_shift(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare baseline and current means and sample standard deviations. Takes raw rows, not value counts."""

    def compute_moments(df: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
        def moment_exprs(name: str) -> dict[str, Column]:
            return {f"{prefix}_mean": F.avg(name), f"{prefix}_std": F.stddev_samp(name)}

        return aggregate_columns(df, columns, moment_exprs, keys)

    # Safe to broadcast: one row per feature.
    baseline_moments = F.broadcast(compute_moments(baseline, [], "reference"))
    shift = percent(
        F.col("current_mean") - F.col("reference_mean"), F.col("reference_mean")
    )
    return (
        compute_moments(current, by, "current")
        .join(baseline_moments, "feature")
        .select(
            *by,
            "feature",
            "reference_mean",
            "current_mean",
            "reference_std",
            "current_std",
        )
        .withColumn("mean_shift_pct", shift)
    )


def _sum_over_categories(
    baseline: DataFrame,
    current: DataFrame,
    by: Sequence[str],
    on: Sequence[str],
    term: Column,
) -> DataFrame:
    """Sum ``term`` over the categories in each sample, and count the baseline rows in all other categories.

    ``term`` may reference the category counts ``base`` and ``n`` and the two sample sizes. Baseline-only
    categories contribute to chi-square and Jensen-Shannon in proportion to their row counts, so the
    ``unmatched`` total accounts for all of them.
    """
    sample_keys = [*by, *on]
    has_value = F.col("value").isNotNull()
    row_count = F.sum(F.when(has_value, F.col("n")))
    baseline_sizes = baseline.groupBy(*on).agg(
        row_count.alias("reference_rows"), F.count("value").alias("known")
    )
    sizes = LookupTable(
        current.groupBy(*sample_keys)
        .agg(row_count.alias("current_rows"))
        .join(baseline_sizes, list(on), "left")
        .fillna(0, ["reference_rows", "current_rows", "known"])
    )
    joined = current.join(
        baseline.select(*on, "value", F.col("n").alias("base")), [*on, "value"], "left"
    )
    return (
        sizes.attach(joined.fillna({"base": 0}), sample_keys)
        .groupBy(*sample_keys, "reference_rows", "current_rows")
        .agg(
            (F.max("known") + F.count_if(has_value & (F.col("base") == 0))).alias(
                "categories"
            ),
            F.sum(F.when(has_value, term)).alias("terms"),
            (F.col("reference_rows") - F.sum("base")).alias("unmatched"),
        )
    )


def _scaled_cdf_gap(just_before: bool) -> Column:
    """Return the gap between the two CDFs at a value, multiplied by both sample sizes to make it an integer.

    With ``just_before``, the sample's distance below the baseline is evaluated just before the value instead.
    """
    n, m = (F.col(name).cast("decimal(18, 0)") for name in ("base_total", "n_total"))
    signed_gap = F.col("n_so_far") * n - F.col("base_so_far") * m
    return (
        F.greatest(signed_gap, F.col("n") * n - F.col("base") * m - signed_gap)
        if just_before
        else F.abs(signed_gap)
    )


def _with_exact_ks_result(gaps: DataFrame) -> DataFrame:
    spark = gaps.sparkSession
    n = F.col("reference_rows")
    m = F.col("current_rows")
    gap = F.col("_gap")
    # There are few rows but each is expensive, so repartition to stop Spark coalescing them into one task.
    repartitioned = gaps.repartition(spark.sparkContext.defaultParallelism)
    stats_df = repartitioned.withColumn(
        "statistic", F.try_divide(gap.cast("double"), n.cast("double") * m)
    )
    return _with_test_result(
        stats_df, exact_ks_tail(spark, n, m, gap, _MIN_P_VALUE)
    ).drop("_gap")


def _with_test_result(stats_df: DataFrame, tail_probability: Column) -> DataFrame:
    p_value = F.col("p_value")
    return stats_df.withColumn("p_value", tail_probability).withColumns(
        {
            "p_value": F.when(p_value < _MIN_P_VALUE, 0.0).otherwise(p_value),
            "drifted": p_value < SIGNIFICANCE,
        }
    )
