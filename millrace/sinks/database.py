"""JDBC connection settings and transaction helpers."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.types import AtomicType, DataType

from millrace.runtime import get_local_scratch_dir, get_shared_folder

SETTING_PREFIX = "spark.millrace.jdbc."
USER_VARIABLE = "MILLRACE_JDBC_USER"
PASSWORD_VARIABLE = "MILLRACE_JDBC_PASSWORD"

# Concurrent writers to an embedded table mostly block each other, so more connections do not improve throughput.
_EMBEDDED_CONNECTIONS = 4

# BIGINT, INTEGER and SMALLINT in java.sql.Types.
_JDBC_INTEGER_TYPES = (-5, 4, 5)

# Lossless mappings from Spark types to column types: standard SQL defaults, then vendor-specific overrides.
_STANDARD_TYPES = {
    "tinyint": "SMALLINT",
    "int": "INTEGER",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    "string": "CLOB",
    "binary": "BLOB",
    "timestamp_ntz": "TIMESTAMP",
}
_MYSQL_TYPES = {
    "string": "LONGTEXT CHARACTER SET utf8mb4",
    "binary": "LONGBLOB",
    "timestamp": "DATETIME(6)",
    "timestamp_ntz": "DATETIME(6)",
}
_VENDOR_TYPES = {
    "mysql": _MYSQL_TYPES,
    "mariadb": _MYSQL_TYPES,
    "postgresql": {"string": "TEXT", "binary": "BYTEA", "timestamp": "TIMESTAMPTZ"},
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings: URL, optional credentials and load limits.

    connections      maximum number of tasks that read or write a table concurrently
    batch_size       rows per insert batch and per fetch
    timeout_seconds  statement timeout; 0 for no limit
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver_class: str | None = None
    connections: int = 8
    batch_size: int = 1000
    timeout_seconds: int = 0

    @classmethod
    def from_settings(
        cls,
        spark: SparkSession,
        url: str | None = None,
        embedded_name: str = "database",
    ) -> Database:
        """Build a Database from the `spark.millrace.jdbc.*` settings, using an embedded one if no URL is set."""

        def get_setting(
            name: str, default: str | int | None = None
        ) -> str | int | None:
            return spark.conf.get(SETTING_PREFIX + name, None) or default

        url = url or get_setting("url")
        return cls(
            url=url or _build_embedded_url(spark, embedded_name),
            user=get_setting("user", os.environ.get(USER_VARIABLE)),
            password=get_setting("password", os.environ.get(PASSWORD_VARIABLE)),
            driver_class=get_setting("driverClass"),
            connections=int(
                get_setting(
                    "connections", cls.connections if url else _EMBEDDED_CONNECTIONS
                )
            ),
            batch_size=int(get_setting("batchSize", cls.batch_size)),
            timeout_seconds=int(get_setting("timeoutSeconds", cls.timeout_seconds)),
        )

    def options(self) -> dict[str, str]:
        """Return the options for Spark's JDBC reader and writer."""
        options = {
            "user": self.user,
            "password": self.password,
            "driver": self.driver_class,
            "numPartitions": self.connections,
            "batchsize": self.batch_size,
            "fetchsize": self.batch_size,
            "queryTimeout": self.timeout_seconds,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def column_type(self, data_type: DataType) -> str:
        """Map a Spark data type to this database's SQL column type."""
        type_name = data_type.simpleString()
        if not isinstance(data_type, AtomicType):
            raise ValueError(
                f"A database column cannot hold {type_name}; write this table to a folder."
            )
        return (_STANDARD_TYPES | _VENDOR_TYPES.get(self.url.split(":")[1], {})).get(
            type_name, type_name.upper()
        )

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Transaction]:
        """Open a transaction that commits on success, rolls back on error and always closes its connection."""
        java = spark._jvm.java
        credentials = java.util.Properties()
        for name, value in (("user", self.user), ("password", self.password)):
            if value is not None:
                credentials.setProperty(name, value)
        if self.driver_class:
            # JARs submitted with the job are only visible to the thread's context class loader.
            driver_cls = (
                java.lang.Thread.currentThread()
                .getContextClassLoader()
                .loadClass(self.driver_class)
            )
            connection = driver_cls.newInstance().connect(self.url, credentials)
        else:
            connection = java.sql.DriverManager.getConnection(self.url, credentials)
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection, self.timeout_seconds)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


class Transaction:
    """Runs the statements that coordinate a load on one open connection. Bulk data never passes through it."""

    def __init__(self, connection: JavaObject, timeout_seconds: int) -> None:
        self._connection = connection
        self._timeout_seconds = timeout_seconds

    def execute(self, sql: str, *parameters: str | int) -> int:
        """Execute a statement and return the number of affected rows."""
        with self._prepared(sql, parameters) as statement:
            return statement.executeLargeUpdate()

    def numbers(self, sql: str, *parameters: str | int) -> list[tuple[int, ...]]:
        """Fetch a small query result as tuples of integers, reading NULL as 0."""
        with self._prepared(sql, parameters) as statement:
            result_set, rows = statement.executeQuery(), []
            column_count = result_set.getMetaData().getColumnCount()
            while result_set.next():
                rows.append(
                    tuple(
                        result_set.getLong(index + 1) for index in range(column_count)
                    )
                )
            return rows

    def number(self, sql: str, *parameters: str | int) -> int:
        """Run a scalar query and return its integer result."""
        return self.numbers(sql, *parameters)[0][0]

    def quote(self, column: str) -> str:
        quote_char = self._connection.getMetaData().getIdentifierQuoteString()
        return quote_char + column.replace(quote_char, quote_char * 2) + quote_char

    def columns(self, table: str) -> dict[str, int]:
        """Map a table's column names, as cased by the database, to their JDBC types."""
        with self._prepared(f"SELECT * FROM {table} WHERE 1 = 0", ()) as statement:
            metadata = statement.executeQuery().getMetaData()
            positions = range(1, metadata.getColumnCount() + 1)
            return {
                metadata.getColumnName(position): metadata.getColumnType(position)
                for position in positions
            }

    def indexed_integers(self, table: str) -> list[str]:
        """Return the integer columns that are the leading column of an index, unique indexes first."""
        column_types = self.columns(table)
        leading_columns = []
        with closing(
            self._connection.getMetaData().getIndexInfo(
                *self._place(table), False, True
            )
        ) as result_set:
            while result_set.next():
                if result_set.getInt("ORDINAL_POSITION") == 1:
                    leading_columns.append(result_set.getString("COLUMN_NAME"))
        return [
            column
            for column in leading_columns
            if column_types.get(column) in _JDBC_INTEGER_TYPES
        ]

    def tables(self, prefix: str) -> list[str]:
        """List the lowercased table names starting with `prefix`. An unqualified prefix uses the current schema."""
        *namespace, name_prefix = self._place(prefix)
        qualifier = prefix[: prefix.rfind(".") + 1]
        names = []
        with closing(
            self._connection.getMetaData().getTables(
                *namespace, name_prefix + "%", None
            )
        ) as result_set:
            while result_set.next():
                names.append((qualifier + result_set.getString("TABLE_NAME")).lower())
        return [name for name in names if name.startswith(prefix.lower())]

    def _place(self, table: str) -> tuple[str | None, str | None, str]:
        """Resolve a table to (catalog, schema, name), as cased by the database. MySQL exposes schemas as catalogs."""
        metadata = self._connection.getMetaData()
        table = table.upper() if metadata.storesUpperCaseIdentifiers() else table
        table = table.lower() if metadata.storesLowerCaseIdentifiers() else table
        schema, _, name = table.rpartition(".")
        if schema and not metadata.supportsSchemasInTableDefinitions():
            return schema, None, name
        return (
            self._connection.getCatalog(),
            schema or self._connection.getSchema(),
            name,
        )

    @contextmanager
    def _prepared(
        self, sql: str, parameters: tuple[str | int, ...]
    ) -> Iterator[JavaObject]:
        with closing(self._connection.prepareStatement(sql)) as statement:
            statement.setQueryTimeout(self._timeout_seconds)
            for position, value in enumerate(parameters, 1):
                statement.setObject(position, value)
            yield statement


def _build_embedded_url(spark: SparkSession, name: str) -> str:
    """Build the JDBC URL of an in-process Apache Derby database for local experimentation. No port is opened."""
    if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {SETTING_PREFIX}url to a database that every executor can reach. "
            "The embedded database is visible to one process only."
        )
    shared_uri = urlparse(get_shared_folder(spark))
    folder = (
        shared_uri.path
        if shared_uri.scheme in ("", "file")
        else get_local_scratch_dir()
    )
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{get_local_scratch_dir()}/derby.log"
    )
    return f"jdbc:derby:{folder}/{name}-{spark.sparkContext.applicationId};create=true"
