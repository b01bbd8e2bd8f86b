"""Micro-batches in database tables, each applied exactly once.

A batch is first staged: every partition sends its rows as prepared inserts, in groups of bounded
size, to a table of the batch's own. One database transaction then deletes and inserts rows by key
and records the batch's number. A crash before the commit leaves the target as it was, and the
replayed batch starts over; after the commit, the replayed batch finds its number and does nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

LEDGER = "applied_batches"
KEY, ORDER, GONE = "row_key", "staged_order", "row_gone"

#: Names of unlimited text and of self-numbering columns, where they differ from Derby's and the SQL standard's.
TEXT_TYPES = {"postgresql": "TEXT", "mysql": "LONGTEXT", "mariadb": "LONGTEXT"}
NUMBERED = {"mysql": "BIGINT AUTO_INCREMENT UNIQUE", "mariadb": "BIGINT AUTO_INCREMENT UNIQUE"}


class Database(NamedTuple):
    """Where a job's result goes: a JDBC address, the table's name, and properties such as user, password and driver."""

    url: str
    table: str
    properties: dict[str, str] = {}
    #: Partitions that write or read at the same time, each over its own connection.
    connections: int = 8
    #: Rows sent in one group.
    group: int = 1000

    def part(self, name: str) -> Database:
        """Another table of the same job."""
        return self._replace(table=f"{self.table}_{name}")


def exact_key(keys: Sequence[str]):
    """A digest of the key columns. Databases may fold case, ignore trailing spaces or limit the length of a
    primary key; equal digests mean equal keys, byte for byte."""
    def written(name: str):
        text = F.col(f"`{name}`").cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(written, keys)), 256)


class DatabaseTable:
    """A table that micro-batches insert into, update and delete from by key.

    keys: the columns that identify a row; a batch holds each key at most once. Without keys, rows are
    only appended. deleted: a boolean column; rows that have it true leave the table.
    """

    def __init__(self, target: Database, keys: Sequence[str] | None = None, deleted: str | None = None):
        self.target, self.keys, self.deleted = target, keys and list(keys), deleted

    @contextmanager
    def _connection(self, spark: SparkSession):
        """One transaction: committed at the end, rolled back on an error."""
        jvm = spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.target.properties.items():
            properties.setProperty(name, value)
        if driver := self.target.properties.get("driver"):
            jvm.java.lang.Class.forName(driver, True, jvm.java.lang.Thread.currentThread().getContextClassLoader())
        connection = jvm.java.sql.DriverManager.getConnection(self.target.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _quoted(self, spark: SparkSession, *names: str) -> str:
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.target.url)
        return ", ".join(map(dialect.quoteIdentifier, names))

    @staticmethod
    def _run(connection, statement: str, *values) -> int:
        prepared = connection.prepareStatement(statement)
        try:
            for place, value in enumerate(values, 1):
                prepared.setObject(place, value)
            return prepared.executeUpdate()
        finally:
            prepared.close()

    @staticmethod
    def _exists(connection, table: str) -> bool:
        found = connection.getMetaData().getTables(None, None, table, None)
        try:
            return found.next()
        finally:
            found.close()

    def _columns(self, spark: SparkSession, schema: StructType) -> str:
        kind = self.target.url.split(":")[1]
        types = {"string": TEXT_TYPES.get(kind, "CLOB"), "double": "DOUBLE PRECISION", "float": "REAL", "binary": "BLOB"}
        return "".join(f", {self._quoted(spark, f.name)} {types.get(f.dataType.simpleString(), f.dataType.simpleString().upper())}"
                       for f in schema.fields if f.name != self.deleted)

    def create(self, spark: SparkSession, schema: StructType) -> None:
        """Creates the table, with its primary key, and the record of applied batches, where they are missing."""
        name = lambda *n: self._quoted(spark, *n)
        tables = {self.target.table: f"{name(KEY)} CHAR(64) NOT NULL PRIMARY KEY{self._columns(spark, schema)}",
                  LEDGER: f"{name('target')} VARCHAR(200) NOT NULL, {name('query')} VARCHAR(100) NOT NULL, {name('batch')} BIGINT NOT NULL, "
                          f"PRIMARY KEY ({name('target', 'query')})"}
        for table, columns in tables.items():
            with self._connection(spark) as connection:
                missing = not self._exists(connection, table)
            if missing:
                try:
                    with self._connection(spark) as connection:
                        self._run(connection, f"CREATE TABLE {name(table)} ({columns})")
                except Exception:
                    with self._connection(spark) as connection:
                        if not self._exists(connection, table):  # unless another job has just created it
                            raise

    def _applied(self, spark: SparkSession, query: str) -> int:
        """The number of the last batch that the query has applied to the table, -1 before the first."""
        name = lambda *n: self._quoted(spark, *n)
        with self._connection(spark) as connection:
            asked = connection.prepareStatement(f"SELECT {name('batch')} FROM {name(LEDGER)} WHERE {name('target')} = ? AND {name('query')} = ?")
            asked.setString(1, self.target.table)
            asked.setString(2, query)
            found = asked.executeQuery()
            if found.next():
                return found.getLong(1)
            self._run(connection, f"INSERT INTO {name(LEDGER)} ({name('target', 'query', 'batch')}) VALUES (?, ?, -1)", self.target.table, query)
            return -1

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
        self.create(spark, df.schema)
        if batch_id <= self._applied(spark, query):
            return
        stage = f"{self.target.table}_{hashlib.sha256(query.encode()).hexdigest()[:8]}_{batch_id}"
        self._stage(df, query, batch_id, stage)
        self._apply(spark, df, query, batch_id, stage)
        self._drop(spark, stage)

    def _drop(self, spark: SparkSession, stage: str) -> None:
        with self._connection(spark) as connection:
            if self._exists(connection, stage):
                self._run(connection, f"DROP TABLE {self._quoted(spark, stage)}")

    def _stage(self, df: DataFrame, query: str, batch_id: int, stage: str) -> None:
        spark = df.sparkSession
        name = lambda *n: self._quoted(spark, *n)
        self._drop(spark, stage)  # what a crashed attempt at the same batch left
        numbered = NUMBERED.get(self.target.url.split(":")[1], "BIGINT GENERATED ALWAYS AS IDENTITY")
        with self._connection(spark) as connection:
            self._run(connection, f"CREATE TABLE {name(stage)} ({name(ORDER)} {numbered}, {name(KEY)} CHAR(64) NOT NULL, {name(GONE)} INT NOT NULL"
                                  f"{self._columns(spark, df.schema)})")
            self._run(connection, f"CREATE INDEX {name(stage + '_k')} ON {name(stage)} ({name(KEY)})")
        # Appended rows are told apart by their place in the batch.
        key = exact_key(self.keys) if self.keys else F.sha2(F.concat_ws("/", F.lit(query), F.lit(batch_id), F.monotonically_increasing_id()), 256)
        gone = F.coalesce(F.col(self.deleted), F.lit(False)).cast("int") if self.deleted else F.lit(0)
        rows = df.withColumn(KEY, key).withColumn(GONE, gone)
        (rows.drop(self.deleted) if self.deleted else rows).write.mode("append").option("numPartitions", self.target.connections).option(
            "batchsize", self.target.group).jdbc(self.target.url, name(stage), properties=self.target.properties)

    def _apply(self, spark: SparkSession, df: DataFrame, query: str, batch_id: int, stage: str) -> None:
        name = lambda *n: self._quoted(spark, *n)
        columns = name(KEY, *(c for c in df.columns if c != self.deleted))
        with self._connection(spark) as connection:
            if not self._run(connection, f"UPDATE {name(LEDGER)} SET {name('batch')} = {batch_id} WHERE {name('target')} = ? AND {name('query')} = ? "
                                         f"AND {name('batch')} < {batch_id}", self.target.table, query):
                return  # another run of the same query was faster
            self._run(connection, f"DELETE FROM {name(self.target.table)} WHERE {name(KEY)} IN (SELECT {name(KEY)} FROM {name(stage)})")
            # A task that ran twice has staged its rows twice; the later ones count. That is rare, and costs a join.
            counted = connection.createStatement().executeQuery(f"SELECT COUNT(*), COUNT(DISTINCT {name(KEY)}) FROM {name(stage)}")
            counted.next()
            latest = "" if counted.getLong(1) == counted.getLong(2) else (
                f"JOIN (SELECT MAX({name(ORDER)}) AS {name('latest')} FROM {name(stage)} GROUP BY {name(KEY)}) latest_rows ON {name(ORDER)} = {name('latest')} ")
            counted.close()
            self._run(connection, f"INSERT INTO {name(self.target.table)} ({columns}) SELECT {columns} FROM {name(stage)} {latest}WHERE {name(GONE)} = 0")

    def read(self, spark: SparkSession) -> DataFrame:
        """The table's rows, read over several connections by the first digit of their digests."""
        name = self._quoted(spark, KEY)
        parts = [f"{name} LIKE '{digit}%'" for digit in "0123456789abcdef"]
        return spark.read.jdbc(self.target.url, self._quoted(spark, self.target.table), predicates=parts, properties=self.target.properties).drop(KEY)
