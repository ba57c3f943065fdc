"""Arithmetic and aggregate expressions that return null when the result is undefined."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip the value to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def signed_log(value: Column) -> Column:
    """Apply ``sign(y) * ln(1 + |y|)``, which compresses both tails and leaves small values nearly unchanged."""
    return F.signum(value) * F.log1p(F.abs(value))


def signed_log_inverse(value: Column) -> Column:
    """Invert :func:`signed_log`."""
    return F.signum(value) * F.expm1(F.abs(value))


def rmse(error: Column) -> Column:
    """Compute the root mean squared error over a group."""
    return F.sqrt(F.avg(error * error))


def mae(error: Column) -> Column:
    """Compute the mean absolute error over a group."""
    return F.avg(F.abs(error))


def has_multiple_values(value: Column) -> Column:
    """Return whether a group has multiple distinct values, avoiding the floating-point error of a variance check."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over a group of complete pairs, or null if either column is constant."""
    pearson_r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_multiple_values(x) & has_multiple_values(y), pearson_r)
