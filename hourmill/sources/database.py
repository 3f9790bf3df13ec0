"""Typed tables in a relational database, written through JDBC.

Executors write in parallel to a per-load staging table. A single transaction then inserts its
distinct rows into the target, so loads are atomic and task retries do not create duplicates.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from hourmill.operators.constraints import constraint_violation, raise_for_violations
from hourmill.schemas import MAX_TEXT_LENGTH
from hourmill.session import is_local, persisted
from hourmill.sources.scratch import materialize, scratch_folder

URL_SETTING = "spark.hourmill.jdbc.url"


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL settings. ``pads_text`` means comparisons ignore trailing spaces."""

    text_type: str = f"VARCHAR({MAX_TEXT_LENGTH})"
    staged_nullable_text_type: str = text_type
    pads_text: bool = False
    extract: str = "EXTRACT({unit} FROM {column})"


STANDARD = Dialect()
# Derby measures string length in UTF-16 code units, up to two per character.
# Spark binds null strings as CLOB when writing to Derby.
DERBY = Dialect(f"VARCHAR({2 * MAX_TEXT_LENGTH})", "CLOB", True, "{unit}({column})")


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _create_index(table: str, columns: Sequence[str]) -> str:
    return f"CREATE INDEX index_{uuid.uuid4().hex} ON {table} ({', '.join(map(_quote, columns))})"


@dataclass(frozen=True)
class Database:
    """A JDBC ``url`` with connection ``properties`` such as the user and password."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 4
    batch_size: int = 10_000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Build from ``spark.hourmill.jdbc.url``, falling back to embedded Derby in local mode."""
        url = spark.conf.get(URL_SETTING, None)
        if url:
            return cls(spark, url)
        if not is_local(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors reach"
            )
        return cls(spark, "jdbc:derby:memory:hourmill;create=true")

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect inferred from the JDBC URL."""
        return DERBY if self.url.startswith("jdbc:derby:") else STANDARD

    def has_table(self, name: str) -> bool:
        """Return whether the connection's schema has a table with exactly this name."""
        with self._connect() as connection:
            tables = connection.getMetaData().getTables(
                None, connection.getSchema(), name, None
            )
            while tables.next():
                if tables.getString("TABLE_NAME") == name:
                    return True
            return False

    def transact(self, *statements: str) -> None:
        """Run statements in one transaction, which is rolled back if any of them fails."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def read(self, table_or_query: str, **options: object) -> DataFrame:
        """Read a table or subquery, passing ``options`` to Spark's JDBC source."""
        reader = self.spark.read.options(fetchsize=self.batch_size, **options)
        return reader.jdbc(self.url, table_or_query, properties=dict(self.properties))

    def write(self, rows: DataFrame, table: str) -> None:
        """Insert rows in batches, using at most ``max_connections`` connections."""
        repartitioned_df = rows.repartition(self.max_connections, *rows.columns)
        writer = repartitioned_df.write.option("batchsize", self.batch_size)
        writer.jdbc(self.url, table, "append", dict(self.properties))

    @contextmanager
    def _connect(self) -> Iterator:
        properties = self.spark._jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            yield connection
        finally:
            connection.close()


class DatabaseTable:
    """A database table with ``columns``, in Spark DDL, and an optional primary ``key``."""

    def __init__(
        self, database: Database, name: str, columns: str, key: Sequence[str] = ()
    ):
        self.database = database
        self.name = name
        self.schema = StructType.fromDDL(columns)
        self.key = list(key)
        # If comparisons ignore trailing spaces, string keys need a length column to match exactly.
        string_keys = [
            name for name in key if self.schema[name].dataType == StringType()
        ]
        padded_keys = string_keys if database.dialect.pads_text else []
        self._lengths = {f"{column}_length": column for column in padded_keys}

    def create_if_absent(self, index_columns: Sequence[str] = ()) -> "DatabaseTable":
        """Create the table if it does not exist, with an index on each of ``index_columns``."""
        if not self.database.has_table(self.name):
            clauses = [
                f"{_quote(column.name)} {self._sql_type(column)}"
                for column in self.schema
            ]
            clauses += [f"{_quote(name)} INT" for name in self._lengths]
            if self.key:
                clauses.append(
                    f"PRIMARY KEY ({', '.join(map(_quote, self._stored_key))})"
                )
            self.database.transact(
                f"CREATE TABLE {_quote(self.name)} ({', '.join(clauses)})",
                *(
                    _create_index(_quote(self.name), [column])
                    for column in index_columns
                ),
            )
        return self

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, preserving duplicates in the input."""
        # Materialized row ids distinguish input duplicates from those written by task retries.
        numbered_df = self._conform(rows).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
        with (
            scratch_folder(self.database.spark, "database") as scratch_dir,
            self._staged(materialize(numbered_df, scratch_dir)) as staging_table,
        ):
            self.database.transact(self._insert_from(staging_table, numbered_df.schema))

    def upsert(self, rows: DataFrame) -> None:
        """Insert rows with new keys and replace those with matching keys, keeping all others."""
        with persisted(rows):
            violations_df = rows.select(
                constraint_violation(self.key, self.schema).alias("fault")
            )
            raise_for_violations(
                violations_df.agg(F.collect_set("fault")).first()[0], self.name
            )
            source_df = self._conform(rows)
            with self._staged(source_df) as staging_table:
                target = _quote(self.name)
                key = [_quote(name) for name in self._stored_key]
                # Without an index, the database may scan the staging table once per target row.
                self.database.transact(_create_index(staging_table, self._stored_key))
                join_condition = " AND ".join(
                    f"s.{column} = {target}.{column}" for column in key
                )
                is_staged = (
                    f"EXISTS (SELECT 1 FROM {staging_table} s WHERE {join_condition})"
                )
                self.database.transact(
                    f"DELETE FROM {target} WHERE {is_staged}",
                    self._insert_from(staging_table, source_df.schema),
                )

    def read(self, split_by: str) -> DataFrame:
        """Read the table in parallel, partitioned by a timestamp's second or a date's day of month.

        Range partitioning on ``split_by`` itself would be skewed by a few outlier dates, leaving
        almost all rows in one task.
        """
        unit, upper_bound = (
            ("DAY", 32)
            if self.schema[split_by].dataType == DateType()
            else ("SECOND", 60)
        )
        partition_expr = self.database.dialect.extract.format(
            unit=unit, column=_quote(split_by)
        )
        df = self.database.read(
            f'(SELECT t.*, CAST({partition_expr} AS INT) AS "part" FROM {_quote(self.name)} t) s',
            partitionColumn="part",
            lowerBound=0,
            upperBound=upper_bound,
            numPartitions=self.database.max_connections,
        )
        return df.select(
            [
                F.col(c.name).cast(c.dataType).alias(c.name, metadata={})
                for c in self.schema
            ]
        )

    @property
    def _stored_key(self) -> list[str]:
        return [*self.key, *self._lengths]

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(F.col(column.name).cast(column.dataType) for column in self.schema),
            *(F.length(column).alias(name) for name, column in self._lengths.items()),
        )

    def _sql_type(self, column: StructField, staged: bool = False) -> str:
        if column.dataType != StringType():
            return column.dataType.simpleString().upper()
        dialect = self.database.dialect
        is_staged_nullable = staged and column.name not in self.key
        return (
            dialect.staged_nullable_text_type
            if is_staged_nullable
            else dialect.text_type
        )

    def _insert_from(self, staging_table: str, staged: StructType) -> str:
        column_list = ", ".join(map(_quote, [*self.schema.names, *self._lengths]))
        select_list = ", ".join(
            f"CAST({_quote(c.name)} AS {self._sql_type(c)}) AS {_quote(c.name)}"
            for c in staged
        )
        return (
            f"INSERT INTO {_quote(self.name)} ({column_list})"
            f" SELECT {column_list} FROM (SELECT DISTINCT {select_list} FROM {staging_table}) s"
        )

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        staging_table = _quote(f"staging_{uuid.uuid4().hex}")
        columns = [
            f"{_quote(c.name)} {self._sql_type(c, staged=True)}" for c in rows.schema
        ]
        self.database.transact(f"CREATE TABLE {staging_table} ({', '.join(columns)})")
        try:
            self.database.write(rows, staging_table)
            yield staging_table
        finally:
            self.database.transact(f"DROP TABLE {staging_table}")
