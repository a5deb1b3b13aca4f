"""An append-only Parquet table partitioned by batch ID."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtlens.operators.frames import conform_to_schema, empty_dataframe
from courtlens.sinks.parquet import overwrite_table
from courtlens.storage import exists


@dataclass(frozen=True)
class AppendTable:
    """A table in ``folder``. Each batch overwrites its own ``batch=<id>`` partition, so replays are idempotent."""

    spark: SparkSession
    folder: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Conform ``df`` to the table schema and write it to the partition for ``batch_id``."""
        overwrite_table(
            conform_to_schema(df, self.schema), f"{self.folder}/batch={batch_id}"
        )

    def read(self) -> DataFrame:
        """Read the rows from all batches."""
        if not exists(self.spark, self.folder):
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.folder)
            .select(*self.schema.names)
        )
