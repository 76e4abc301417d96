"""The interface that each feed type implements for the sync job."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from showtally.functions.keys import row_hash
from showtally.sources.csv_files import CsvLayout
from showtally.sources.schemas import ITEM_KEYS, build_schema


class Feed(ABC):
    """Definition of a source file included in every push, and of its target collection.

    An *entry* is a valid row of the file, cleaned and keyed by its `slug`. A *record* is an
    entry with all of `fields`, including any derived from the rest of the file.
    """

    name: str
    rows_table: str
    target_table: str
    layout: CsvLayout
    fields: StructType

    schema_version: str
    """Saved with the hashes. Bump it when `fields` changes to trigger a full sync."""

    sticky: tuple[str, ...]
    """Fields where a missing source value preserves the target value instead of clearing it."""

    retired: tuple[str, ...]
    """Legacy columns that a sync drops from the collection."""

    @property
    def header_column(self) -> str:
        """The name of the column in the pushes table that holds this file's header row."""
        return f"{self.name}_header"

    @property
    def item_schema(self) -> StructType:
        """The schema of a new collection."""
        return build_schema(*ITEM_KEYS, *self.fields)

    @abstractmethod
    def entries(self, rows: DataFrame) -> DataFrame:
        """Drop invalid rows, clean the rest and add their keys. Other columns pass through."""

    @abstractmethod
    def has_known_labels(self) -> Column:
        """Return whether an entry uses only labels that the sites can display."""

    def records(self, rows: DataFrame) -> DataFrame:
        """Build records from complete files. Rows must include their push's `updated_at`."""
        return self.entries(rows)

    def hashed_records(self, rows: DataFrame) -> DataFrame:
        """Return `records` with a `row_hash` computed over each record's fields."""
        return self.records(rows).withColumn("row_hash", row_hash(*self.fields.names))
