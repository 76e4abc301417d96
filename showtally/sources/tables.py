"""Read input tables from a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from showtally.sources.files import HadoopPath
from showtally.sources.schemas import TABLES


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class Tables:
    """A data directory that holds each input table as a `<name>.parquet` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return HadoopPath(self.spark, self.path(name)).exists()

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def or_empty(self, name: str, skip_damaged: bool = False) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist.

        A corrupt file fails the job unless `skip_damaged` is set. Set it only if losing the
        file's rows is harmless.
        """
        if not self.has(name):
            return create_empty_df(self.spark, TABLES[name])
        reader = self.spark.read.schema(TABLES[name]).option(
            "ignoreCorruptFiles", skip_damaged
        )
        return reader.parquet(self.path(name))
