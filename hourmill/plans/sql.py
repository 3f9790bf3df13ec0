"""Ad hoc and parameterized Spark SQL over the warehouse layers."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hourmill.operators.parsing import with_document
from hourmill.sources import archives
from hourmill.sources.scratch import materialize
from hourmill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

Parameters = Mapping[str, Any] | Sequence[Any]


class SqlSession:
    """Runs SQL against ``tables``, each registered as a temp view under its name.

    Parameters are bound, never interpolated: ``:name`` binds from a mapping, ``?`` binds from a
    sequence, and ``IDENTIFIER(:name)`` binds a table name. Errors propagate to the caller.
    """

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]):
        self.spark = spark
        for name, df in tables.items():
            df.createOrReplaceTempView(name)

    @classmethod
    def over(cls, warehouse: Warehouse) -> "SqlSession":
        """Create a session over all warehouse layers.

        ``raw_lines`` exposes each event in the variant column ``document``. The session is
        read-only, so it warns about incomplete writes and leaves recovery to the writer.
        """
        lines = archives.read_raw_lines(warehouse.spark, warehouse.raw_root)
        tables = {
            "clean_events": warehouse.clean,
            warehouse.fact_name: warehouse.fact,
            **{
                summary.table: warehouse.summary(summary)
                for summary in warehouse.summaries
            },
        }
        for name, table in tables.items():
            if table.is_being_written():
                logger.warning("%s has an unfinished write, and may lack rows", name)
        table_dfs = {name: table.read() for name, table in tables.items()}
        return cls(warehouse.spark, {"raw_lines": with_document(lines), **table_dfs})

    def execute(
        self, statement: str, parameters: Parameters | None = None
    ) -> DataFrame:
        """Run one statement, or one ``BEGIN ... END`` script."""
        if parameters is None:
            return self.spark.sql(statement)
        bind_values = (
            dict(parameters) if isinstance(parameters, Mapping) else list(parameters)
        )
        return self.spark.sql(statement, args=bind_values)

    def execute_all(
        self, statements: Iterable[str], parameters: Mapping[str, Any] | None = None
    ) -> list[DataFrame]:
        """Run statements in order and return their results, raising on the first failure."""
        return [self.execute(statement, parameters) for statement in statements]

    def save_as(
        self, name: str, query: str, parameters: Parameters | None = None
    ) -> None:
        """Create or replace the temp view ``name`` with the result of ``query``.

        The result is materialized first, so the query may read the view that it replaces.
        """
        materialize(self.execute(query, parameters)).createOrReplaceTempView(name)
