"""JDBC connection and transaction management.

Executors read and write data through Spark's JDBC data source. The connections in this module
are only used to execute statements.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from daybook.scratch import create_scratch_folder

log = logging.getLogger(__name__)

URL_SETTING = "spark.daybook.jdbc.url"

# An ephemeral database does not need to sync to disk on each commit.
_EPHEMERAL_DERBY_PROPERTIES = {
    "derby.system.durability": "test",
    "derby.storage.logBufferSize": "1048576",
}


@dataclass(frozen=True)
class Dialect:
    """Database-specific JDBC driver, column types and connection properties."""

    connector_class: str
    text_type: str
    json_type: str
    properties: Mapping[str, str] = field(default_factory=dict)


_DIALECTS = {
    "derby": Dialect(
        connector_class="org.apache.derby.iapi.jdbc.AutoloadedDriver",
        text_type="CLOB",
        json_type="CLOB",
    ),
    "postgresql": Dialect(
        connector_class="org.postgresql.Driver",
        text_type="TEXT",
        json_type="JSONB",
        # Allow binding string parameters to JSONB columns.
        properties={"stringtype": "unspecified", "reWriteBatchedInserts": "true"},
    ),
}


class Transaction:
    """Executes SQL statements in a single atomic transaction."""

    def __init__(self, connection: JavaObject) -> None:
        self._connection = connection

    def run(self, sql: str, *date_params: date) -> int:
        """Execute `sql` with `date_params` bound in order and return the affected row count."""
        statement = self._connection.prepareStatement(sql)
        try:
            for position, day in enumerate(date_params, start=1):
                statement.setDate(position, day)
            return statement.executeLargeUpdate()
        finally:
            statement.close()

    def has_schema(self, name: str) -> bool:
        return _has_exact_match(
            self._connection.getMetaData().getSchemas(None, name), TABLE_SCHEM=name
        )

    def has_table(self, qualified_name: str) -> bool:
        schema, _, name = qualified_name.rpartition(".")
        schema = schema or self._connection.getSchema()
        result_set = self._connection.getMetaData().getTables(None, schema, name, None)
        return _has_exact_match(result_set, TABLE_SCHEM=schema, TABLE_NAME=name)


def _has_exact_match(result_set: JavaObject, **expected: str) -> bool:
    """Check for an exact name match, since JDBC metadata lookups treat `_` as a wildcard."""
    try:
        while result_set.next():
            if all(
                result_set.getString(column) == name
                for column, name in expected.items()
            ):
                return True
        return False
    finally:
        result_set.close()


@dataclass(frozen=True)
class Database:
    """A PostgreSQL or Derby database.

    Attributes:
        properties: connection properties such as `user` and `password`.
        connections: maximum number of tasks that may read or write concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Return the database at `spark.daybook.jdbc.url`, or a new embedded one if unset."""
        url = spark.conf.get(URL_SETTING, None)
        return cls(spark, url) if url else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an in-process Derby database that lasts until the application ends."""
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"executors in other processes cannot reach an embedded database; set {URL_SETTING}"
            )
        if not spark._jvm.java.time.ZoneId.systemDefault().getRules().isFixedOffset():
            log.warning(
                "Derby confuses the hour that this JVM's zone repeats; run the JVM in UTC"
            )
        database_dir = urlparse(create_scratch_folder(spark, "database")).path
        database = cls(spark, f"jdbc:derby:{database_dir}/data;create=true")
        system_props = spark._jvm.System.getProperties()
        system_props.putIfAbsent("derby.stream.error.file", f"{database_dir}/derby.log")
        # Derby reads these at database startup. Unset them afterwards so others are unaffected.
        added_keys = [
            key
            for key, value in _EPHEMERAL_DERBY_PROPERTIES.items()
            if system_props.putIfAbsent(key, value) is None
        ]
        try:
            database._connect().close()
        finally:
            for key in added_keys:
                system_props.remove(key)
        return database

    @property
    def dialect(self) -> Dialect:
        subprotocol = self.url.removeprefix("jdbc:").partition(":")[0]
        if subprotocol not in _DIALECTS:
            raise ValueError(
                f"unsupported database {subprotocol!r}; use one of {sorted(_DIALECTS)}"
            )
        return _DIALECTS[subprotocol]

    @property
    def options(self) -> dict[str, str]:
        return {**self.dialect.properties, **self.properties}

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back on an exception."""
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _connect(self) -> JavaObject:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        # JDBC drivers added with --jars are only visible to the context class loader.
        loader = jvm.Thread.currentThread().getContextClassLoader()
        jdbc_driver = loader.loadClass(self.dialect.connector_class).newInstance()
        return jdbc_driver.connect(self.url, properties)


def quoted(name: str) -> str:
    """Quote `name` as a case-sensitive SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


def quote_table_name(qualified_name: str) -> str:
    """Quote a table name that may be schema-qualified, such as `raw.issues`."""
    return ".".join(map(quoted, qualified_name.rsplit(".", 1)))
