"""JDBC access to relational databases. The JDBC driver jar must be on Spark's classpath."""

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

Bound = int | date | datetime

# Fetch and insert rows in batches, and keep timestamps timezone-naive.
_SPARK_OPTIONS = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}

# Defaults per database type. Spark finds a driver supplied with ``--jars`` only if its class is specified.
# Without the other three properties, MySQL ignores the fetch and batch sizes and may garble Chinese text.
_DEFAULT_PROPERTIES = {
    "postgresql": {"driver": "org.postgresql.Driver"},
    "mysql": {
        "driver": "com.mysql.cj.jdbc.Driver",
        "characterEncoding": "utf-8",
        "useCursorFetch": "true",
        "rewriteBatchedStatements": "true",
    },
}


@dataclass(frozen=True)
class Partitioning:
    """Range partitioning for a parallel JDBC read, on a numeric, date or timestamp column.

    ``column`` is a SQL expression in the database's dialect, so string keys can be partitioned by their hash.
    The bounds only determine the partition boundaries: out-of-range and null values are still read.
    """

    column: str
    lower: Bound
    upper: Bound
    connections: int

    def conditions(self) -> list[str]:
        """Return one predicate per connection.

        Spark's built-in JDBC partitioning supports neither expressions nor timezone-naive timestamps.
        """
        span = self.upper - self.lower
        boundaries = sorted(
            {
                self.lower + span * i // self.connections
                for i in range(1, self.connections)
            }
        )
        if not boundaries:
            return ["1 = 1"]
        literals = [
            str(boundary) if isinstance(boundary, int) else f"'{boundary}'"
            for boundary in boundaries
        ]
        return [
            f"{self.column} < {literals[0]} OR {self.column} IS NULL",
            *(
                f"{self.column} >= {low} AND {self.column} < {high}"
                for low, high in pairwise(literals)
            ),
            f"{self.column} >= {literals[-1]}",
        ]


@dataclass(frozen=True)
class Database:
    """A database's JDBC URL and connection properties, such as ``user`` and ``password``."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def postgresql(
        cls, host: str, name: str, user: str, password: str, port: int = 5432
    ) -> "Database":
        """Create the connection settings for a PostgreSQL database."""
        return cls(
            f"jdbc:postgresql://{host}:{port}/{name}",
            {"user": user, "password": password},
        )

    @classmethod
    def mysql(
        cls, host: str, name: str, user: str, password: str, port: int = 3306
    ) -> "Database":
        """Create the connection settings for a MySQL database."""
        return cls(
            f"jdbc:mysql://{host}:{port}/{name}", {"user": user, "password": password}
        )

    @property
    def kind(self) -> str:
        """The database type from the JDBC URL, such as ``postgresql``."""
        return self.url.removeprefix("jdbc:").partition(":")[0]

    @property
    def connection_properties(self) -> dict[str, str]:
        """The defaults for this database type, overridden by ``properties``."""
        return {**_DEFAULT_PROPERTIES.get(self.kind, {}), **self.properties}

    def read_table(
        self, spark: SparkSession, table: str, partitioning: Partitioning | None = None
    ) -> DataFrame:
        """Read a table or view. Spark pushes filters and column pruning down to the database."""
        predicates = partitioning.conditions() if partitioning else None
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options()
        )

    def read_query(
        self, spark: SparkSession, query: str, partitioning: Partitioning | None = None
    ) -> DataFrame:
        """Read the result of a query in the database's SQL dialect, with the column types the database reports."""
        return self.read_table(
            spark, f"(\n{query.strip().rstrip(';')}\n) answer", partitioning
        )

    def append(self, df: DataFrame, table: str, max_connections: int) -> None:
        """Insert rows from the executors, in one transaction per connection."""
        df.write.option("numPartitions", max_connections).jdbc(
            self.url, table, "append", self._options()
        )

    def execute(self, spark: SparkSession, sql: str) -> int:
        """Execute and commit a statement that has no result set, and return the number of affected rows."""
        with closing(self._connect(spark)) as connection, closing(
            connection.createStatement()
        ) as statement:
            return statement.executeLargeUpdate(sql)

    def _options(self) -> dict[str, str]:
        return {**_SPARK_OPTIONS, **self.connection_properties}

    def _connect(self, spark: SparkSession):
        properties = spark._jvm.java.util.Properties()
        for name, value in self.connection_properties.items():
            properties.setProperty(name, value)
        return spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
