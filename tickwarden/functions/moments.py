"""Mergeable count, mean and variance statistics for incremental aggregation."""

from typing import NamedTuple, Self

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


class Moments(NamedTuple):
    """Count, mean and sum of squared deviations from the mean for a set of values.

    Unlike raw sums of squares, these are numerically stable when merged (Chan, Golub and LeVeque, 1983), and
    constant values keep a variance of exactly 0. All fields are zero for an empty set.
    """

    size: Column
    mean: Column
    squares: Column

    @classmethod
    def of_group(cls, value_col: str) -> Self:
        """Build the moments of a column as aggregate expressions."""
        is_constant = F.min(value_col) == F.max(value_col)
        return cls(
            F.count(value_col),
            F.when(is_constant, F.min(value_col)).otherwise(F.avg(value_col)),
            F.when(is_constant, 0.0).otherwise(
                F.var_pop(value_col) * F.count(value_col)
            ),
        )

    @classmethod
    def of_frame(cls, value_col: str, window: WindowSpec) -> Self:
        """Build the moments of a column as window expressions."""
        count = F.count(value_col).over(window)
        variance = F.var_pop(value_col).over(window)
        mean = F.when(variance == 0, F.min(value_col).over(window)).otherwise(
            F.avg(value_col).over(window)
        )
        return cls(count, F.zeroifnull(mean), F.zeroifnull(variance * count))

    @classmethod
    def stored(cls, prefix: str = "") -> Self:
        """Read moments from the output of `columns`. Nulls, such as from an outer join, are treated as an empty set."""
        return cls(*(F.zeroifnull(prefix + name) for name in cls._fields))

    def columns(self, prefix: str = "") -> list[Column]:
        return [
            value.alias(prefix + name)
            for name, value in zip(self._fields, self, strict=True)
        ]

    def merge(self, other: Self) -> Self:
        total_count = self.size + other.size
        delta = other.mean - self.mean
        other_weight = F.zeroifnull(F.try_divide(other.size, total_count))
        return type(self)(
            total_count,
            F.when(self.size == 0, other.mean).otherwise(
                self.mean + delta * other_weight
            ),
            self.squares + other.squares + delta * other_weight * delta * self.size,
        )

    @property
    def std(self) -> Column:
        """Population standard deviation; null for the empty set."""
        return F.sqrt(F.try_divide(self.squares, self.size))
