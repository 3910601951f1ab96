"""Data cleaning pipelines with an audit trail of every changed cell and removed row.

A pipeline produces a :class:`CleaningState` (the ``ledger``): the input rows, each with its cleaned values,
a removal flag and a list of audit entries. The cleaned table, audit log and summaries are all
derived from that state, so they are consistent and the steps run only once.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    from_json,
    get,
    inline,
    lit,
    struct,
    to_date,
)
from pyspark.sql.types import NumericType

from panelsmith.functions.dates import parse_iso_date_lenient
from panelsmith.functions.sql import identifier, literal
from panelsmith.operators import series as scans
from panelsmith.operators.duplicates import KeepPolicy
from panelsmith.operators.relational import get_existing_columns, has_prefix
from panelsmith.storage import materialize

REMOVED_COLUMN = "_removed"
AUDIT_ENTRIES_COLUMN = "_entries"
_ENTRY_VALUE_TYPES = {
    "before_value": "DOUBLE",
    "after_value": "DOUBLE",
    "before_text": "STRING",
    "after_text": "STRING",
}
_ENTRY_ARRAY_TYPE = (
    f"ARRAY<STRUCT<change INT, {', '.join(map(' '.join, _ENTRY_VALUE_TYPES.items()))}>>"
)
_CHANGE_ARRAY_TYPE = (
    "ARRAY<STRUCT<step STRING, column_name STRING, removed BOOLEAN, reason STRING>>"
)
_EMPTY_ENTRIES_SQL = f"CAST(array() AS {_ENTRY_ARRAY_TYPE})"


class Change(NamedTuple):
    """Metadata for one type of audit entry: a step's column update or row removal."""

    step: str
    column_name: str
    removed: bool
    reason: str


@dataclass(frozen=True)
class CleaningState:
    """The state of ``source`` during cleaning. Audit entries in ``rows`` reference ``changes`` by index.

    If ``flagged_key`` is set, ``rows`` already has a column that flags duplicates of that key.
    """

    source: DataFrame
    rows: DataFrame
    row_id: str
    columns: tuple[str, ...]
    changes: tuple[Change, ...] = ()
    steps_run: int = 0
    flagged_key: tuple[str, ...] = ()

    @classmethod
    def open(cls, df: DataFrame, row_id: str) -> CleaningState:
        """Create the initial state for ``df``. ``row_id`` names a unique integer column that defines row order."""
        rows = df.selectExpr(
            "*",
            f"false AS {REMOVED_COLUMN}",
            f"{_EMPTY_ENTRIES_SQL} AS {AUDIT_ENTRIES_COLUMN}",
        )
        return cls(df, rows, row_id, tuple(df.columns))

    def materialized(self) -> CleaningState:
        """Return a materialized copy of this state, to avoid recomputation when reading several outputs."""
        projected_df = self.rows.selectExpr(
            *map(identifier, [*self.columns, REMOVED_COLUMN, AUDIT_ENTRIES_COLUMN])
        )
        return replace(self, rows=materialize(projected_df), flagged_key=())

    def clean(self, flag: str | None = None) -> DataFrame:
        """Return the remaining rows with cleaned values. ``flag`` names an optional column marking changed rows."""
        flag_exprs = (
            [f"size({AUDIT_ENTRIES_COLUMN}) > 0 AS {identifier(flag)}"] if flag else []
        )
        return self.rows.filter(f"NOT {REMOVED_COLUMN}").selectExpr(
            *map(identifier, self.columns), *flag_exprs
        )

    def audit_log(self) -> DataFrame:
        """Return one audit entry per changed cell or removed row.

        Numeric values are logged in ``before_value`` and ``after_value``, other values in ``before_text``
        and ``after_text``.
        """
        entries = self._explained(
            self.rows.select(self.row_id, inline(AUDIT_ENTRIES_COLUMN))
        )
        return entries.select(
            self.row_id, "step", "column_name", *_ENTRY_VALUE_TYPES, "removed", "reason"
        )

    def audit_summary(self) -> DataFrame:
        """Return the entry count and affected columns for each step that made changes, highest count first."""
        change_counts = (
            self.rows.selectExpr(f"explode({AUDIT_ENTRIES_COLUMN}.change) AS change")
            .groupBy("change")
            .count()
        )
        return (
            self._explained(change_counts.coalesce(1))
            .groupBy("step")
            .agg(
                expr("sum(count) AS changes"),
                expr(
                    "array_join(array_sort(collect_set(column_name)), ', ') AS columns_changed"
                ),
            )
            .orderBy(desc("changes"), "step")
        )

    def summary(self, by: Sequence[str] = ()) -> DataFrame:
        """Return ``rows_in``, ``rows_out``, ``steps_run`` and ``audit_entries``, overall or per ``by`` group."""
        return self.rows.groupBy(*by).agg(
            expr("count(*) AS rows_in"),
            expr(f"count_if(NOT {REMOVED_COLUMN}) AS rows_out"),
            expr(f"{self.steps_run} AS steps_run"),
            expr(
                f"coalesce(sum(size({AUDIT_ENTRIES_COLUMN}.change)), 0) AS audit_entries"
            ),
        )

    def rewrite(
        self,
        step: str,
        reason: str,
        values: Mapping[str, Column],
        change_condition: str | None = None,
    ) -> CleaningState:
        """Update columns and log each changed cell in rows that have not been removed.

        ``change_condition`` overrides change detection: a SQL template with ``{0}`` as the old value and ``{1}`` the new.
        """
        staged_df = self.rows.withColumns(
            {f"_new_{column}": value for column, value in values.items()}
        )
        schema = staged_df.schema
        entries = []
        for index, column in enumerate(values, len(self.changes)):
            old = identifier(column)
            new = identifier(f"_new_{column}")
            is_numeric = isinstance(schema[column].dataType, NumericType)
            fields = (
                f"{old}, {new}, NULL, NULL"
                if is_numeric
                else f"NULL, NULL, {old}, {new}"
            )
            entries.append(
                _audit_entry_sql(
                    index,
                    (change_condition or "NOT ({0} <=> {1})").format(old, new),
                    fields,
                )
            )
        updates = {column: identifier(f"_new_{column}") for column in values} | {
            AUDIT_ENTRIES_COLUMN: _append_entries_sql(*entries)
        }
        select_exprs = [
            f"{updates.get(name, identifier(name))} AS {identifier(name)}"
            for name in self.rows.columns
        ]
        changes = tuple(Change(step, column, False, reason) for column in values)
        flagged_key = () if values.keys() & self.flagged_key else self.flagged_key
        rows = staged_df.selectExpr(*select_exprs)
        return replace(
            self, rows=rows, changes=self.changes + changes, flagged_key=flagged_key
        )

    def remove(
        self, step: str, reason: str, subject: str, condition: Column
    ) -> CleaningState:
        """Mark rows matching ``condition`` as removed and log them, with the value of ``subject`` if it is a column."""
        logged_value = identifier(subject) if subject in self.columns else "NULL"
        entry = _audit_entry_sql(
            len(self.changes), "_leaving", f"NULL, NULL, {logged_value}, NULL"
        )
        rows = (
            self.rows.withColumn("_leaving", coalesce(condition, lit(False)))
            .withColumns(
                {
                    AUDIT_ENTRIES_COLUMN: expr(_append_entries_sql(entry)),
                    REMOVED_COLUMN: expr(f"{REMOVED_COLUMN} OR _leaving"),
                }
            )
            .drop("_leaving")
        )
        return replace(
            self,
            rows=rows,
            changes=(*self.changes, Change(step, subject, True, reason)),
            flagged_key=(),
        )

    def along(
        self, partition_by: Sequence[str], order_by: Sequence[str] = ()
    ) -> scans.SeriesScanPlan:
        """Plan a scan sorted by ``order_by`` and row ID, with removed rows partitioned separately."""
        removal_keys = (
            [REMOVED_COLUMN] if any(change.removed for change in self.changes) else []
        )
        return scans.SeriesScanPlan.plan(
            self.rows, [*partition_by, *removal_keys], [*order_by, self.row_id]
        )

    def _explained(self, entries: DataFrame) -> DataFrame:
        """Add the fields of the :class:`Change` that each entry references."""
        changes_json = json.dumps([change._asdict() for change in self.changes])
        changes = from_json(lit(changes_json), _CHANGE_ARRAY_TYPE)
        return entries.withColumn("_change", get(changes, "change")).select(
            "*", "_change.*"
        )


def _audit_entry_sql(change_index: int, condition: str, fields: str) -> str:
    """Build SQL for an array that holds one audit entry if a non-removed row matches, and is otherwise empty."""
    entry = f"CAST(array(struct({change_index}, {fields})) AS {_ENTRY_ARRAY_TYPE})"
    return f"IF(NOT {REMOVED_COLUMN} AND ({condition}), {entry}, {_EMPTY_ENTRIES_SQL})"


def _append_entries_sql(*entries: str) -> str:
    return f"concat({', '.join([AUDIT_ENTRIES_COLUMN, *entries])})"


CleaningStep = Callable[[CleaningState], CleaningState]


@dataclass(frozen=True)
class CleaningPipeline:
    """An ordered list of cleaning steps. Each builder method returns a new pipeline with the step appended.

    Steps skip missing measure columns and ignore rows removed by earlier steps.
    """

    steps: tuple[CleaningStep, ...] = ()

    def apply(self, df: DataFrame, row_id: str) -> CleaningState:
        """Run the steps in order on ``df``."""
        ledger = CleaningState.open(df, row_id)
        for step in self.steps:
            ledger = step(ledger)
        return replace(ledger, steps_run=len(self.steps))

    def then(self, step: CleaningStep) -> CleaningPipeline:
        """Append a custom step built on :meth:`CleaningState.rewrite` or :meth:`CleaningState.remove`."""
        return CleaningPipeline((*self.steps, step))

    def drop_prefixed(
        self, column: str, prefix: str, name: str = "remove_aggregates"
    ) -> CleaningPipeline:
        """Remove aggregate rows, identified by a code that starts with ``prefix``."""
        reason = f"A code starting with {prefix} sums other rows"
        return self.then(
            lambda ledger: ledger.remove(
                name, reason, column, has_prefix(column, prefix)
            )
        )

    def parse_dates(self, column: str, name: str = "parse_dates") -> CleaningPipeline:
        """Convert a string or timestamp column to dates. Invalid date strings become null."""

        def step(ledger: CleaningState) -> CleaningState:
            dtype = dict(ledger.rows.dtypes)[column]
            if dtype == "date":
                return ledger
            parsed_date = (
                parse_iso_date_lenient(column) if dtype == "string" else to_date(column)
            )
            change_condition = "NOT ({0} <=> CAST({1} AS " + dtype + "))"
            return ledger.rewrite(
                name,
                "Standardized to a calendar day",
                {column: parsed_date},
                change_condition,
            )

        return self.then(step)

    def clip(
        self, columns: Sequence[str], floor: float = 0, name: str = "clip_negatives"
    ) -> CleaningPipeline:
        """Clip values to a minimum of ``floor``. Nulls are compared as 0, so only a positive floor replaces them."""
        sql_template = (
            f"IF(coalesce({{0}}, 0) < {literal(floor)}, {literal(floor)}, {{0}})"
        )
        return self._map_cells(
            name,
            f"A correction cannot take a count below {floor}",
            columns,
            sql_template,
        )

    def zero_impute(
        self, columns: Sequence[str], name: str = "zero_impute_flow_measures"
    ) -> CleaningPipeline:
        """Fill nulls in daily flow measures with 0."""
        return self._map_cells(
            name, "A day without a report counts no events", columns, "coalesce({0}, 0)"
        )

    def zero_fill_leading(
        self, columns: Sequence[str], name: str = "zero_fill_leading_nans"
    ) -> CleaningPipeline:
        """Fill nulls with 0. Intended for the leading nulls left by :meth:`forward_fill`."""
        return self._map_cells(
            name, "Nothing had been reported yet", columns, "coalesce({0}, 0)"
        )

    def forward_fill(
        self,
        columns: Sequence[str],
        entity: str,
        order_by: Sequence[str] = (),
        name: str = "forward_fill_cumulative",
    ) -> CleaningPipeline:
        """Forward-fill nulls within each entity, sorted by ``order_by`` and then by row ID.

        Rows with a null entity belong to no series, so their values are set to null without an audit entry.
        """

        def step(ledger: CleaningState) -> CleaningState:
            fill_columns = {
                f"_filled_{column}": column
                for column in get_existing_columns(ledger.rows, columns)
            }
            if not fill_columns:
                return ledger
            # Flag duplicates in the same scan, so a later deduplication on this key can skip its own scan.
            order_key = struct(lit(True), *order_by)
            filled_df = scans.forward_fill(
                ledger.rows,
                ledger.along([entity], order_by),
                fill_columns,
                _surplus=scans.last_non_null(order_key),
            )
            flagged_df = filled_df.withColumn(
                "_surplus", order_key.eqNullSafe(col("_surplus"))
            )
            ledger = replace(ledger, rows=flagged_df, flagged_key=(entity, *order_by))
            values = {
                column: col(filled_column)
                for filled_column, column in fill_columns.items()
            }
            return ledger.rewrite(
                name,
                "The last report still holds",
                values,
                "{0} IS NULL AND {1} IS NOT NULL",
            )

        return self.then(step)

    def deduplicate(
        self, key: Sequence[str], keep: KeepPolicy = "first", name: str = "deduplicate"
    ) -> CleaningPipeline:
        """Keep the ``first`` or ``last`` row per key by row ID, or use ``none`` to drop all rows with a duplicate key."""
        flag_duplicates = {
            "first": _flag_all_but_first,
            "last": _flag_all_but_last,
            "none": _flag_all_duplicates,
        }[keep]

        def step(ledger: CleaningState) -> CleaningState:
            flagged_ledger = replace(ledger, rows=flag_duplicates(ledger, tuple(key)))
            return flagged_ledger.remove(
                name, "Another row has the same key", str(list(key)), col("_surplus")
            )

        return self.then(step)

    def _map_cells(
        self, name: str, reason: str, columns: Sequence[str], sql_template: str
    ) -> CleaningPipeline:
        def step(ledger: CleaningState) -> CleaningState:
            values = {
                column: expr(sql_template.format(identifier(column)))
                for column in get_existing_columns(ledger.rows, columns)
            }
            return ledger.rewrite(name, reason, values)

        return self.then(step)


def _flag_all_but_first(ledger: CleaningState, key: tuple[str, ...]) -> DataFrame:
    if key and key == ledger.flagged_key:
        return ledger.rows
    return ledger.along(key).scan(
        ledger.rows, earlier={"_surplus": scans.largest(lit(True))}
    )


def _flag_all_but_last(ledger: CleaningState, key: tuple[str, ...]) -> DataFrame:
    scanned_df = ledger.along(key).scan(
        ledger.rows, overall={"_last": scans.largest(col(ledger.row_id))}
    )
    return scanned_df.withColumn("_surplus", col(ledger.row_id) < col("_last"))


def _flag_all_duplicates(ledger: CleaningState, key: tuple[str, ...]) -> DataFrame:
    scanned_df = ledger.along(key).scan(
        ledger.rows, overall={"_copies": scans.total(lit(1))}
    )
    return scanned_df.withColumn("_surplus", col("_copies") > 1)
