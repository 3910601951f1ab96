"""Load tables atomically into a relational database over JDBC, and query it to reconcile the load.

Executors write to staging tables. A single transaction then copies the rows into the target tables, so
readers never see a partial load, and the target tables keep their grants, indexes and views.
"""

from __future__ import annotations

import datetime as dt
import graphlib
import logging
import sys
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from decimal import Decimal
from functools import partial

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelsmith.functions.numbers import clamp
from panelsmith.operators.dimensions import LOAD_STAMP
from panelsmith.operators.star import Keys
from panelsmith.session import run_concurrently, runs_locally
from panelsmith.storage import qualify_path

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.panelsmith.jdbc."
TARGET_SETTING_PREFIX = "spark.panelsmith.{}.jdbc."
MAX_LOAD_ATTEMPTS = 3

COLUMN_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    "string": "CLOB",
}
# Dialect-specific overrides of the standard types, keyed by JDBC URL scheme.
DIALECT_TYPE_OVERRIDES = {
    "mysql": {"string": "LONGTEXT CHARACTER SET utf8mb4", "timestamp": "DATETIME(6)"},
    "postgresql": {"string": "TEXT"},
}
# Unbounded text cannot be indexed, so string key columns have a maximum length.
KEY_TEXT_TYPE = "VARCHAR(255)"

# Disable Derby's log file in the working directory and enlarge its cache. More writers would only add lock contention.
EMBEDDED_PROPERTIES = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.storage.pageCacheSize": "8000",
}
EMBEDDED_CONNECTIONS = 2


@dataclass(frozen=True)
class Database:
    """Connection settings. ``properties`` holds the user, the password, the ``driver`` and any other JDBC option."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    batch_size: int = 10_000
    max_connections: int = 8

    @classmethod
    def from_settings(
        cls, spark: SparkSession, target: str | None = None
    ) -> Database | None:
        """Build a ``Database`` from the session's ``spark.panelsmith.jdbc.*`` settings, or return None if ``url`` is unset.

        Settings under ``spark.panelsmith.<target>.jdbc.`` take precedence.
        """
        prefixes = (
            [SETTING_PREFIX, TARGET_SETTING_PREFIX.format(target)]
            if target
            else [SETTING_PREFIX]
        )
        settings = {
            key.removeprefix(prefix): value
            for prefix in prefixes
            for key, value in spark.conf.getAll.items()
            if key.startswith(prefix)
        }
        url = settings.pop("url", None)
        schema = settings.pop("schema", None)
        return cls(spark, url, settings, schema) if url else None

    def load(
        self,
        tables: Mapping[str, DataFrame],
        keys: Mapping[str, Keys],
        create: bool = False,
        replace: bool = False,
    ) -> None:
        """Stage and publish the tables in a single call; see :meth:`staged`."""
        with self.staged(tables, keys, create, replace) as publish:
            publish()

    @contextmanager
    def staged(
        self,
        tables: Mapping[str, DataFrame],
        keys: Mapping[str, Keys],
        create: bool = False,
        replace: bool = False,
    ) -> Iterator[Callable[[], None]]:
        """Write staging tables and yield a function that publishes them, parent tables first.

        With ``replace``, existing rows are deleted. Otherwise rows are appended, skipping those that match an
        existing row on the keys and on all columns other than strings and timestamps. Reruns are therefore
        idempotent, while a conflicting row violates the primary key and rolls back the whole load. With ``create``,
        any missing schema, tables (with their ``keys``) and columns are created. Few databases support
        infinity, so infinite values are clamped to the finite double range.
        """
        parents = {
            name: set(keys[name].foreign.values()) & set(tables) if name in keys else ()
            for name in tables
        }
        load_order = list(graphlib.TopologicalSorter(parents).static_order())
        staging = {name: f"staging_{uuid.uuid4().hex}" for name in load_order}

        def publish() -> None:
            statements = [
                sql
                for name in load_order
                if create
                for sql in self._prepare(name, tables[name], keys.get(name))
            ]
            statements += [
                f"DELETE FROM {self._table(name)}"
                for name in reversed(load_order)
                if replace
            ]
            for name in load_order:
                may_have_rows = not replace and self.columns(name)
                statements.append(
                    self._copy(
                        staging[name],
                        name,
                        tables[name],
                        keys.get(name) if may_have_rows else None,
                    )
                )
            self._execute(statements)

        if create and self.schema and not self._has_schema():
            self._execute([f"CREATE SCHEMA {self._quoted(self.schema)}"])
        self._execute(
            [
                self._create_table(staging[name], tables[name], None)
                for name in load_order
            ]
        )
        try:
            run_concurrently(
                self.spark,
                *[
                    partial(self._fill, staging[name], tables[name])
                    for name in load_order
                ],
            )
            yield publish
        finally:
            self._execute(
                [f"DROP TABLE {self._table(name)}" for name in staging.values()]
            )

    def columns(self, table: str) -> list[str]:
        """Return the table's column names, or an empty list if it does not exist."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            escape = metadata.getSearchStringEscape() or ""
            catalog, schema = connection.getCatalog(), connection.getSchema()
            if self.schema:
                catalog, schema = (
                    (self.schema, None)
                    if self._scheme == "mysql"
                    else (catalog, self.schema)
                )
            pattern = table.replace(escape, 2 * escape) if escape else table
            rows = _fetch_string_rows(
                metadata.getColumns(catalog, schema, pattern, "%"),
                "TABLE_SCHEM",
                "TABLE_NAME",
                "COLUMN_NAME",
            )
        # JDBC treats the names as LIKE patterns, where an underscore matches any character, so keep only exact matches.
        return [
            column
            for *qualified_name, column in rows
            if qualified_name == [schema, table]
        ]

    def totals(
        self, table: str, sum_columns: Sequence[str] = ()
    ) -> tuple[int, dict[str, Decimal | None]]:
        """Return the table's row count and the sum of each of ``sum_columns`` (None if it has no non-null values)."""
        sum_exprs = [f"SUM({self._quoted(column)})" for column in sum_columns]
        count, *totals = self._numbers(
            f"SELECT {', '.join(['COUNT(*)', *sum_exprs])} FROM {self._table(table)}"
        )
        return int(count), dict(zip(sum_columns, totals, strict=True))

    def stamped_rows(self, table: str, loaded_at: dt.datetime) -> int:
        """Count the rows whose load timestamp equals ``loaded_at``."""
        if LOAD_STAMP not in self.columns(table):
            return 0
        timestamp = self.spark._jvm.java.sql.Timestamp(
            int(loaded_at.timestamp()) * 1000
        )
        timestamp.setNanos(loaded_at.microsecond * 1000)
        query = f"SELECT COUNT(*) FROM {self._table(table)} WHERE {self._quoted(LOAD_STAMP)} = ?"
        return int(self._numbers(query, timestamp)[0])

    def orphan_rows(self, table: str, keys: Keys) -> int:
        """Count the rows with at least one unmatched foreign key, and log a warning if there are any."""
        child = self._table(table)
        joins = []
        orphan_conditions = []
        for column, parent in self._quoted_parents(keys):
            joins.append(f"LEFT JOIN {parent} ON {parent}.{column} = {child}.{column}")
            orphan_conditions.append(f"{parent}.{column} IS NULL")
        (orphan_count,) = self._numbers(
            f"SELECT COUNT(*) FROM {child} {' '.join(joins)} WHERE {' OR '.join(orphan_conditions)}"
        )
        if orphan_count:
            log.warning("%d rows of %s have no parent row", orphan_count, table)
        return int(orphan_count)

    def _fill(self, staging_table: str, df: DataFrame) -> None:
        """Append ``df`` to the staging table from the executors, with one transaction per partition.

        Losing an executor just after it commits leaves duplicate rows, so a row count mismatch triggers a reload.
        """
        options = {
            **self.properties,
            "batchsize": str(self.batch_size),
            "numPartitions": str(self.max_connections),
        }
        double_columns = [column for column, dtype in df.dtypes if dtype == "double"]
        max_double = sys.float_info.max
        clamped_df = df.withColumns(
            {
                column: clamp(col(column), -max_double, max_double)
                for column in double_columns
            }
        )
        expected_count = df.count()
        for attempt in range(1, MAX_LOAD_ATTEMPTS + 1):
            clamped_df.write.jdbc(
                self.url, self._table(staging_table), "append", options
            )
            if (staged_count := self.totals(staging_table)[0]) == expected_count:
                return
            log.warning(
                "Attempt %d staged %d rows instead of %d",
                attempt,
                staged_count,
                expected_count,
            )
            self._execute([f"DELETE FROM {self._table(staging_table)}"])
        raise RuntimeError(
            f"The database did not take exactly {expected_count} rows in {MAX_LOAD_ATTEMPTS} attempts."
        )

    def _copy(
        self, staging_table: str, table: str, df: DataFrame, dedup_keys: Keys | None
    ) -> str:
        columns = self._quoted(*df.columns)
        insert = f"INSERT INTO {self._table(table)} ({columns}) SELECT {columns} FROM {self._table(staging_table)} s"
        if dedup_keys is None:
            return insert
        key_columns = [*dedup_keys.primary, *dedup_keys.grain]
        value_columns = [
            name
            for name, dtype in df.dtypes
            if dtype not in ("string", "timestamp") and name not in key_columns
        ]
        conditions = [f"t.{name} = s.{name}" for name in map(self._quoted, key_columns)]
        conditions += [
            f"(t.{name} = s.{name} OR t.{name} IS NULL AND s.{name} IS NULL)"
            for name in map(self._quoted, value_columns)
        ]
        return f"{insert} WHERE NOT EXISTS (SELECT 1 FROM {self._table(table)} t WHERE {' AND '.join(conditions)})"

    def _prepare(self, table: str, df: DataFrame, keys: Keys | None) -> list[str]:
        """Return the DDL statements that create the table or add any columns of ``df`` that it is missing."""
        existing_columns = self.columns(table)
        if not existing_columns:
            return [self._create_table(table, df, keys)]
        missing_columns = [
            f"{self._quoted(name)} {self._types[dtype]}"
            for name, dtype in df.dtypes
            if name not in existing_columns
        ]
        return [
            f"ALTER TABLE {self._table(table)} ADD COLUMN {column}"
            for column in missing_columns
        ]

    def _create_table(self, table: str, df: DataFrame, keys: Keys | None) -> str:
        key_types = {
            dtype: f"{sql} NOT NULL"
            for dtype, sql in {**self._types, "string": KEY_TEXT_TYPE}.items()
        }
        key_columns = {*keys.primary, *keys.grain, *keys.foreign} if keys else ()
        types = {
            name: key_types[dtype] if name in key_columns else self._types[dtype]
            for name, dtype in df.dtypes
        }
        definitions = [f"{self._quoted(name)} {sql}" for name, sql in types.items()]
        if keys:
            definitions.append(f"PRIMARY KEY ({self._quoted(*keys.primary)})")
            if keys.grain:
                definitions.append(f"UNIQUE ({self._quoted(*keys.grain)})")
            for column, parent in self._quoted_parents(keys):
                definitions.append(
                    f"FOREIGN KEY ({column}) REFERENCES {parent} ({column})"
                )
        return f"CREATE TABLE {self._table(table)} ({', '.join(definitions)})"

    def _has_schema(self) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            return [self.schema] in _fetch_string_rows(
                (
                    metadata.getCatalogs()
                    if self._scheme == "mysql"
                    else metadata.getSchemas()
                ),
                1,
            )

    def _execute(self, statements: Sequence[str]) -> None:
        """Execute the statements in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _numbers(self, query: str, *parameters: JavaObject) -> list[Decimal | None]:
        with self._connection() as connection:
            statement = connection.prepareStatement(query)
            for index, parameter in enumerate(parameters, 1):
                statement.setObject(index, parameter)
            result_set = statement.executeQuery()
            (row,) = _fetch_string_rows(
                result_set, *range(1, result_set.getMetaData().getColumnCount() + 1)
            )
        return [None if value is None else Decimal(value) for value in row]

    def _connection(self) -> closing[JavaObject]:
        """Connect through Spark's JDBC connection factory, which also finds drivers supplied via ``spark.jars``."""
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(dict(self.properties))
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", settings
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return closing(dialect.createConnectionFactory(options).apply(-1))

    def _quoted_parents(self, keys: Keys) -> list[tuple[str, str]]:
        return [
            (self._quoted(column), self._table(parent))
            for column, parent in keys.foreign.items()
        ]

    def _table(self, name: str) -> str:
        return (
            f"{self._quoted(self.schema)}.{self._quoted(name)}"
            if self.schema
            else self._quoted(name)
        )

    def _quoted(self, *names: str) -> str:
        quote = "`" if self._scheme == "mysql" else '"'
        return ", ".join(
            quote + name.replace(quote, 2 * quote) + quote for name in names
        )

    @property
    def _scheme(self) -> str:
        return self.url.split(":")[1]

    @property
    def _types(self) -> dict[str, str]:
        return COLUMN_TYPES | DIALECT_TYPE_OVERRIDES.get(self._scheme, {})


@contextmanager
def embedded_database(spark: SparkSession, folder: str) -> Iterator[Database]:
    """Open or create an embedded Derby database in the driver JVM for local-mode loads. No port is opened.

    Data is stored in ``folder`` if that is a local path; otherwise it is held in memory until the context exits.
    Executors in other processes cannot access it, so configure a shared database when running on a cluster.
    """
    if not runs_locally(spark):
        raise RuntimeError(
            f"Executors cannot see an embedded database. Set {SETTING_PREFIX}url to a shared one."
        )
    for key, value in EMBEDDED_PROPERTIES.items():
        spark._jvm.System.getProperties().putIfAbsent(key, value)
    scheme, _, path = qualify_path(spark, folder).partition(":")
    name, close_command = (
        (path, "shutdown")
        if scheme == "file"
        else (f"memory:{uuid.uuid4().hex}", "drop")
    )
    url = f"jdbc:derby:{name}"
    Database(spark, url, {"create": "true"})._execute([])
    try:
        yield Database(spark, url, max_connections=EMBEDDED_CONNECTIONS)
    finally:
        # Derby signals a successful shutdown by throwing an exception.
        with suppress(Py4JJavaError):
            Database(spark, url, {close_command: "true"})._execute([])


def _fetch_string_rows(
    result_set: JavaObject, *columns: str | int
) -> list[list[str | None]]:
    """Fetch the given columns of a small JDBC result set as strings."""
    rows = []
    while result_set.next():
        rows.append([result_set.getString(column) for column in columns])
    return rows
