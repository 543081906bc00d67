"""Z-score and interquartile range (IQR) expressions shared by all outlier detectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwarden.functions.numeric import (
    column,
    finite_or_null,
    is_true,
    positive_or_null,
)

# Relative tolerance for threshold comparisons. A single outlier among ten prices has a z-score of
# exactly 3, and its flag must not depend on the order in which tasks sum the prices.
TOLERANCE = 1e-12
NEGLIGIBLE_SCORE = 1e-9


def population_stddev(value: Column | str) -> Column:
    """Aggregate to the population standard deviation, returning exactly 0 if all values are equal.

    Merging partial aggregates can leave a small floating-point error, and dividing by that error
    would produce extreme z-scores for a constant price.
    """
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.stddev_pop(value))


def z_score(value: Column | str, mean: Column | str, std: Column | str) -> Column:
    """Return the z-score, or null if the value is not finite or `std` is not positive."""
    score = (finite_or_null(value) - column(mean)) / positive_or_null(std)
    return F.when(F.abs(score) <= NEGLIGIBLE_SCORE, 0.0).otherwise(score)


def reaches_threshold(score: Column | str, threshold: Column | float) -> Column:
    """Return whether the absolute score is at least `threshold`; false for a null score."""
    return is_true(F.abs(score) >= threshold * (1 - TOLERANCE))


def iqr_fences(
    q1: Column | str, q3: Column | str, multiplier: float
) -> tuple[Column, Column]:
    """Return the lower and upper fences, `multiplier` IQRs below `q1` and above `q3`."""
    margin = (column(q3) - column(q1)) * multiplier
    return column(q1) - margin, column(q3) + margin


def is_below(value: Column | str, limit: Column | str) -> Column:
    """Return whether the value is below the limit by more than the relative tolerance."""
    return column(value) < column(limit) - F.abs(limit) * TOLERANCE


def is_above(value: Column | str, limit: Column | str) -> Column:
    """Return whether the value is above the limit by more than the relative tolerance."""
    return column(value) > column(limit) + F.abs(limit) * TOLERANCE


def is_outside(value: Column | str, lower: Column | str, upper: Column | str) -> Column:
    """Return whether the value is finite and outside the fences; never null."""
    return is_true(
        is_below(finite_or_null(value), lower) | is_above(finite_or_null(value), upper)
    )
