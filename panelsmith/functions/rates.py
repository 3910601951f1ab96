"""Derived measures, computed per row or aggregated over groups."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, try_divide, when

from panelsmith.functions.numbers import clamp


@dataclass(frozen=True)
class PerHead:
    """A measure per ``scale`` inhabitants. The rate is null when the population is null or 0.

    Aggregation over time uses the rate for each entity's maximum measure.
    """

    aggregation: ClassVar[str] = "MAX"

    name: str
    measure: str
    scale: int
    decimals: int
    population: str = "population"
    unit: str = ""

    @property
    def measures(self) -> tuple[str, ...]:
        """The base measures used to compute the rate."""
        return (self.measure,)

    @property
    def definition(self) -> str:
        """The human-readable formula."""
        return f"{self.measure} / {self.population} * {self.scale}"

    def of(self, amount: Column | str, population: Column | str) -> Column:
        """Compute the unrounded rate for the given amount and population."""
        return try_divide(amount, population) * self.scale

    def per_row(self) -> Column:
        """Compute the unrounded rate for each row."""
        return self.of(self.measure, self.population)

    def pooled(self) -> Column:
        """Compute the rate from the sums over rows with a non-null measure and a positive population."""
        is_valid = isnotnull(self.measure) & (col(self.population) > 0)
        return self.of(
            _sum_where(is_valid, self.measure), _sum_where(is_valid, self.population)
        )


@dataclass(frozen=True)
class Percentage:
    """``part`` as a percentage of ``whole``, clamped to 0..100. Null when ``whole`` is below ``min_whole``.

    Aggregation over time recomputes it from each entity's maximum ``part`` and maximum ``whole``.
    """

    aggregation: ClassVar[str] = "RECOMPUTE"

    name: str
    part: str
    whole: str
    min_whole: float
    decimals: int
    unit: str = ""

    @property
    def measures(self) -> tuple[str, ...]:
        """The base measures used to compute the percentage."""
        return self.part, self.whole

    @property
    def definition(self) -> str:
        """The human-readable formula."""
        return f"{self.part} / {self.whole} * 100, where {self.whole} is at least {self.min_whole:g}"

    def of(self, part: Column, whole: Column) -> Column:
        """Compute the unrounded percentage for the given part and whole."""
        return when(
            whole >= self.min_whole, clamp(try_divide(part, whole) * 100, 0.0, 100.0)
        )

    def per_row(self) -> Column:
        """Compute the unrounded percentage for each row."""
        return self.of(col(self.part), col(self.whole))

    def pooled(self) -> Column:
        """Compute the percentage from the sums over rows where both ``part`` and ``whole`` are non-null."""
        is_valid = isnotnull(self.part) & isnotnull(self.whole)
        return self.of(
            _sum_where(is_valid, self.part), _sum_where(is_valid, self.whole)
        )


Rate = PerHead | Percentage


def _sum_where(condition: Column, column: str) -> Column:
    return F.sum(when(condition, col(column)))
