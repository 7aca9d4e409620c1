"""A warehouse backed by a SQL table, accessed over JDBC."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from itertools import pairwise
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators.keys import filter_new_rows
from pricetrail.schemas import (
    COLUMNS,
    DAY,
    EXTERNAL_COLUMNS,
    EXTERNAL_DAY,
    KEY,
    TEXT,
    WAREHOUSE,
)
from pricetrail.sources.tables import empty_table
from pricetrail.sources.workspace import materialize

# SQLSTATE for "no such table" in PostgreSQL, in Derby (table, schema), and in MySQL and H2.
_TABLE_NOT_FOUND_SQLSTATES = ("42P01", "42X05", "42Y07", "42S02")

_DEAL, _DAY = '"deal_id"', f'"{EXTERNAL_DAY}"'
_COLUMN_LIST = ", ".join(f'"{name}"' for name in EXTERNAL_COLUMNS)


@dataclass(frozen=True)
class JdbcWarehouse:
    """A :class:`~pricetrail.sources.warehouse.Warehouse` with an enforced primary key; its day column is ``date``.

    Reads run as one query per day. For days too large for one task, ``key_splits`` (deal ids in the database's
    ascending sort order) further partitions each day by key range. The default column types are PostgreSQL's.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    text_type: str = "TEXT"
    key_type: str = "TEXT"
    key_splits: Sequence[str] = ()
    write_connections: int = 8
    batch_size: int = 1000
    write_attempts: int = 3

    @contextmanager
    def _transaction(self) -> Iterator:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        # DriverManager cannot see classes added with --jars, so instantiate a configured driver directly.
        driver_class = self.properties.get("driver")
        driver = (
            getattr(jvm, driver_class)()
            if driver_class
            else jvm.java.sql.DriverManager.getDriver(self.url)
        )
        connection = driver.connect(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _execute(self, *statements: str) -> None:
        with self._transaction() as statement:
            for sql in statements:
                statement.execute(sql)

    def exists(self) -> bool:
        """Return whether the table exists. Errors other than "no such table" propagate."""
        try:
            self._execute(f"SELECT 1 FROM {self.table} WHERE 1 = 0")
        except Py4JJavaError as error:
            sql_error = self.spark._jvm.java.lang.Class.forName("java.sql.SQLException")
            if (
                sql_error.isInstance(error.java_exception)
                and error.java_exception.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES
            ):
                return False
            raise
        return True

    def create_statement(self) -> str:
        """Return the table's CREATE TABLE statement."""
        column_defs = []
        for name, column in zip(EXTERNAL_COLUMNS, WAREHOUSE, strict=True):
            is_key = column.name in KEY
            text_type = self.key_type if is_key else self.text_type
            sql_type = (
                text_type
                if column.dataType == TEXT
                else column.dataType.simpleString().upper()
            )
            column_defs.append(f'"{name}" {sql_type}{" NOT NULL" if is_key else ""}')
        return f"CREATE TABLE {self.table} ({', '.join(column_defs)}, PRIMARY KEY ({_DEAL}, {_DAY}))"

    def create(self) -> None:
        if not self.exists():
            self._execute(self.create_statement())

    def _stored_days(self) -> list[date]:
        query = f"(SELECT DISTINCT {_DAY} FROM {self.table} WHERE {_DAY} IS NOT NULL) stored_days"
        return [
            row[0]
            for row in self.spark.read.jdbc(
                self.url, query, properties=dict(self.properties)
            ).collect()
        ]

    def _slices(self, days: Collection[date]) -> list[str]:
        bounds = [
            None,
            *("'" + split.replace("'", "''") + "'" for split in self.key_splits),
            None,
        ]
        key_ranges = [
            (f" AND {_DEAL} >= {low}" if low else "")
            + (f" AND {_DEAL} < {high}" if high else "")
            for low, high in pairwise(bounds)
        ]
        return [
            f"{_DAY} = '{day}'{key_range}"
            for day in sorted(set(days))
            for key_range in key_ranges
        ]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        predicates = (
            self._slices(self._stored_days() if days is None else days)
            if self.exists()
            else []
        )
        if not predicates:
            return empty_table(self.spark, WAREHOUSE)
        df = self.spark.read.jdbc(
            self.url,
            self.table,
            predicates=predicates,
            properties=dict(self.properties),
        )
        df = df.withColumnRenamed(EXTERNAL_DAY, DAY)
        return df.select(
            *[df[column.name].cast(column.dataType) for column in WAREHOUSE]
        )

    def insert(self, df: DataFrame, days: Collection[date]) -> None:
        """Insert rows in parallel, with one transaction per task.

        If an executor is lost just after committing, Spark retries the task and hits a primary key violation.
        After a failure, the existing keys are therefore reread and only the missing rows are inserted.
        """
        options = {
            **self.properties,
            "batchsize": str(self.batch_size),
            "numPartitions": str(self.write_connections),
        }
        pending_df = df.select(*COLUMNS)
        for attempt in range(1, self.write_attempts + 1):
            try:
                pending_df.toDF(*EXTERNAL_COLUMNS).write.jdbc(
                    self.url, self.table, "append", options
                )
                return
            except Py4JJavaError:
                if attempt == self.write_attempts:
                    raise
                pending_df = materialize(filter_new_rows(pending_df, self.read(days)))

    def upsert(self, df: DataFrame, days: Collection[date]) -> None:
        """Load ``df`` into a per-run staging table, then delete matching rows and insert in one transaction."""
        staging = replace(self, table=f"{self.table}_{uuid4().hex[:12]}")
        key_condition = " AND ".join(
            f"incoming.{name} = {self.table}.{name}" for name in (_DEAL, _DAY)
        )
        self._execute(staging.create_statement())
        try:
            staging.insert(df, days)
            self._execute(
                f"DELETE FROM {self.table} WHERE EXISTS (SELECT 1 FROM {staging.table} incoming WHERE {key_condition})",
                f"INSERT INTO {self.table} ({_COLUMN_LIST}) SELECT {_COLUMN_LIST} FROM {staging.table}",
            )
        finally:
            self._execute(f"DROP TABLE {staging.table}")
