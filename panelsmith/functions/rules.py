"""Declarative row-level validation rules.

Rules are plain values, so they can be declared before a SparkSession exists and stored in configuration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit

from panelsmith.functions.sql import identifier, literal


@dataclass(frozen=True)
class Rule:
    """A named condition that valid rows must satisfy.

    ``condition`` is a SQL expression, or a function that takes ``columns`` and returns a boolean column.
    ``null_passes`` controls whether a row passes when the condition evaluates to null.
    """

    name: str
    columns: tuple[str, ...]
    condition: str | Callable[..., Column]
    null_passes: bool = False

    def fails(self) -> Column:
        """Return a non-null boolean column that is true for rows that violate the rule."""
        if isinstance(self.condition, str):
            return expr(f"NOT coalesce({self.condition}, {self.null_passes})")
        return ~coalesce(self.condition(*map(col, self.columns)), lit(self.null_passes))

    def or_null(self) -> Rule:
        """Return a copy of the rule that allows nulls, leaving them to the completeness check."""
        return replace(self, null_passes=True)


def applicable_rules(rules: Iterable[Rule], columns: Iterable[str]) -> list[Rule]:
    """Return the rules whose required columns are all in ``columns``."""
    available_columns = set(columns)
    return [rule for rule in rules if available_columns.issuperset(rule.columns)]


def matches(name: str, column: str, pattern: str) -> Rule:
    """Require the value to match a regular expression anchored at the start of the string."""
    return _column_rule(name, column, "RLIKE " + literal(rf"\A(?:{pattern})"))


def one_of(name: str, column: str, values: Iterable[str | float]) -> Rule:
    """Require the value to be one of ``values``."""
    return _column_rule(name, column, f"IN ({', '.join(map(literal, values))})")


def within(name: str, column: str, low: float, high: float) -> Rule:
    """Require the value to be between ``low`` and ``high``, inclusive."""
    return _column_rule(name, column, f"BETWEEN {literal(low)} AND {literal(high)}")


def positive(name: str, column: str) -> Rule:
    """Require the value to be greater than 0."""
    return _column_rule(name, column, "> 0")


def not_negative(name: str, column: str) -> Rule:
    """Require the value to be greater than or equal to 0."""
    return _column_rule(name, column, ">= 0")


def is_date(name: str, column: str) -> Rule:
    """Require the value to be a date, or a string that can be cast to one."""
    quoted = identifier(column)
    return Rule(
        name,
        (column,),
        f"IF({quoted} IS NULL, NULL, try_cast({quoted} AS DATE) IS NOT NULL)",
    )


def column_at_least(name: str, larger: str, smaller: str) -> Rule:
    """Require column ``larger`` to be greater than or equal to column ``smaller``, treating null as 0."""
    return Rule(
        name,
        (larger, smaller),
        f"coalesce({identifier(larger)}, 0) >= coalesce({identifier(smaller)}, 0)",
    )


def both_or_neither(name: str, first: str, second: str) -> Rule:
    """Require two columns to be both null or both non-null."""
    return Rule(
        name,
        (first, second),
        f"({identifier(first)} IS NULL) = ({identifier(second)} IS NULL)",
    )


def required_when(name: str, precondition: Rule, column: str) -> Rule:
    """Require ``column`` to be non-null in rows that pass ``precondition``."""
    return Rule(
        name,
        (*precondition.columns, column),
        lambda *cols: precondition.fails() | cols[-1].isNotNull(),
    )


def _column_rule(name: str, column: str, predicate: str) -> Rule:
    return Rule(name, (column,), f"{identifier(column)} {predicate}")
