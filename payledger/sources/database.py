"""Staging and model tables in a relational database, over JDBC.

Spark reads a table in ranges of its id and writes it in parallel batches. The
driver's jar for the database has to be on Spark's class path.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from payledger.sources.tables import MODEL_ORDER, MODEL_SCHEMAS, conform_to


@dataclass
class Database:
    """Where the tables are, and how many connections a read or write may use."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)  # user, password, driver, ...
    connections: int = 8
    batch_rows: int = 10_000

    def read(self, spark: SparkSession, table: str, range_column: str | None = None) -> DataFrame:
        """A whole table; with a whole-number or date ``range_column``, in equal ranges of it.

        Rows without a value in that column are part of the first range. Filters and
        column choices are passed on to the database.
        """
        options = {**self.properties, "url": self.url, "fetchsize": str(self.batch_rows)}
        reader = spark.read.format("jdbc").options(**options)
        if range_column:
            ends = reader.option("query", f"SELECT min({range_column}) AS low, max({range_column}) AS high FROM {table}")
            low, high = ends.load().first()
            if low is not None:
                reader = spark.read.format("jdbc").options(
                    **options,
                    partitionColumn=range_column,
                    lowerBound=str(low),
                    upperBound=str(high),
                    numPartitions=str(self.connections),
                )
            else:
                reader = spark.read.format("jdbc").options(**options)
        return reader.option("dbtable", table).load()

    def write(self, rows: DataFrame, table: str, replace: bool = False) -> None:
        """Add ``rows`` to a table, or put them in place of its rows.

        Every task commits its own rows. A replaced table keeps its columns, keys and
        rights; one that doesn't exist yet is made.
        """
        writer = rows.coalesce(self.connections).write.format("jdbc").options(
            **self.properties, url=self.url, dbtable=table, batchsize=str(self.batch_rows), truncate=str(replace).lower()
        )
        writer.mode("overwrite" if replace else "append").save()


def replace_staging_table(staging: DataFrame, database: Database, table: str = "staging_payroll") -> bool:
    """Make ``staging`` the database's staging table; without rows, leave it and return False."""
    if staging.isEmpty():
        return False
    database.write(staging, table, replace=True)
    return True


class DatabaseStore:
    """The nine model tables in a database, for ``payledger.plans.model.load_model``.

    The tables have to exist, with their unique keys. A load only adds rows whose key is
    missing, so one that stopped half-way through a table can be run again.
    """

    def __init__(self, spark: SparkSession, database: Database, schema: str = "") -> None:
        self.spark, self.database = spark, database
        self._prefix = f"{schema}." if schema else ""

    def read(self, name: str) -> DataFrame:
        wanted = MODEL_SCHEMAS[name]
        range_column = "id" if "id" in wanted.names else "payroll_id"
        return conform_to(self.database.read(self.spark, self._prefix + name, range_column), wanted)

    def append(self, name: str, rows: DataFrame) -> None:
        self.database.write(conform_to(rows, MODEL_SCHEMAS[name]), self._prefix + name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in MODEL_ORDER}
