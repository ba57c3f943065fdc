"""Count, mean and sum of squared deviations, in a form that can be merged across chunks of a series.

The formulas follow Chan, Golub and LeVeque (1983). Constant values give a deviation of exactly zero.
"""

from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


class Moments(NamedTuple):
    """Expressions for the moments of a set of values. ``mean`` and ``squares`` are null if it is empty."""

    size: Column
    mean: Column
    squares: Column

    @classmethod
    def of(cls, value: Column, window: WindowSpec | None = None) -> "Moments":
        """Compute the moments of the non-null values over a window, or per group if no window is given."""
        aggregates = (
            agg_fn(value) for agg_fn in (F.count, F.avg, F.var_pop, F.min, F.max)
        )
        count, mean, variance, low, high = (
            expr if window is None else expr.over(window) for expr in aggregates
        )
        return cls(count, F.when(low == high, low).otherwise(mean), variance * count)

    @classmethod
    def named(cls, prefix: str) -> "Moments":
        """Reference the moment columns that :meth:`columns` created with this prefix."""
        return cls(*(F.col(f"{prefix}_{field}") for field in cls._fields))

    def columns(self, prefix: str) -> list[Column]:
        """Return the three expressions, aliased with this prefix."""
        return [
            value.alias(f"{prefix}_{field}") for field, value in self._asdict().items()
        ]

    def plus(self, other: "Moments") -> "Moments":
        """Merge these moments with those of a disjoint set."""
        n_left, n_right = (
            F.coalesce(moments.size, F.lit(0)) for moments in (self, other)
        )
        delta = F.coalesce(other.mean - self.mean, F.lit(0.0))
        right_weight = F.try_divide(n_right, n_left + n_right)
        within_squares = F.coalesce(self.squares, F.lit(0.0)) + F.coalesce(
            other.squares, F.lit(0.0)
        )
        mean = F.coalesce(self.mean, other.mean) + delta * right_weight
        return Moments(
            n_left + n_right,
            mean,
            within_squares + delta * delta * n_left * right_weight,
        )

    def pooled(self, window: WindowSpec, reference_mean: Column) -> "Moments":
        """Pool the moments of all sets in a window. ``reference_mean``, one of their means, keeps the sums small."""
        delta = self.mean - reference_mean
        count = F.sum(self.size).over(window)
        mean_delta = F.try_divide(F.sum(self.size * delta).over(window), count)
        squares = F.sum(self.squares + self.size * delta * delta).over(window)
        return Moments(
            count,
            reference_mean + mean_delta,
            squares - count * mean_delta * mean_delta,
        )

    def zscore(self, value: Column) -> Column:
        """Return the z-score using the sample standard deviation, or null with fewer than two distinct values."""
        return F.try_divide(
            value - self.mean, F.sqrt(F.try_divide(self.squares, self.size - 1))
        )
