"""A versioned output store with atomic multi-table commits.

A run writes plain Parquet to new directories, then publishes one small manifest that lists
each table's directories:

    <root>/_versions/0000000002.json
    <root>/items/run=2-5f1c.../site_id_mod_8=3/part-....parquet

Readers use the latest manifest, so they never see partial writes, and an interrupted run leaves
only unreferenced directories. Nothing is overwritten, and nothing is deleted without a
`Retention`. A store expects one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from showtally.operators.lineage import new_scratch_path
from showtally.sources.files import HadoopPath
from showtally.sources.retention import Retention
from showtally.sources.tables import create_empty_df

APPENDS_PER_COMPACTION = 8


class ConcurrentPublishError(RuntimeError):
    """Raised when another run published first. None of this run's writes are visible; retry it."""


@dataclass(frozen=True, eq=False)
class Partitioning:
    """A table's partition spec: the partition column name and a non-null value expression."""

    name: str
    value: Column

    @classmethod
    def by_date(cls, column: str) -> "Partitioning":
        """Partition by a date column."""
        return cls(column, col(column))

    @classmethod
    def by_hash(cls, key: str, num_buckets: int) -> "Partitioning":
        """Hash-partition by `key` into a fixed number of buckets."""
        return cls(f"{key}_mod_{num_buckets}", pmod(xxhash64(key), lit(num_buckets)))

    def touched_by(self, df: DataFrame) -> "Partitions":
        """Return the partitions that the rows of `df` belong to."""
        values = df.agg(collect_set(self.value).cast("array<string>")).first()[0]
        return Partitions(self, values)


@dataclass(frozen=True)
class Partitions:
    """A selection of a table's partitions.

    If the table is partitioned differently, any non-empty selection covers the whole table, for
    both reads and overwrites. A job that reads, merges and overwrites thus also repartitions it.
    """

    partitioning: Partitioning
    values: Collection


@dataclass(frozen=True)
class _ManifestEntry:
    """Manifest metadata for one table or export. `folders` are relative to the store root."""

    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    partitioned_by: str | None = None
    adopted_path: str | None = None
    appends: int = 0

    def folders_of(self, partitions: Partitions | None) -> list[str]:
        if partitions is None:
            return self.folders
        if partitions.partitioning.name != self.partitioned_by:
            return self.folders if partitions.values else []
        partition_names = {
            f"{self.partitioned_by}={value}" for value in partitions.values
        }
        return [
            folder
            for folder in self.folders
            if folder.rpartition("/")[2] in partition_names
        ]

    def folders_to_merge(self) -> list[str]:
        """Return the directories to merge into the next append under tiered compaction."""
        appends, num_runs = self.appends + 1, 0
        while appends % APPENDS_PER_COMPACTION == 0:
            appends, num_runs = (
                appends // APPENDS_PER_COMPACTION,
                num_runs + APPENDS_PER_COMPACTION - 1,
            )
        runs = list(
            dict.fromkeys(folder.split("/")[1] for folder in reversed(self.folders))
        )
        return [
            folder for folder in self.folders if folder.split("/")[1] in runs[:num_runs]
        ]


@dataclass(frozen=True)
class Store:
    """An output directory with numbered versions."""

    spark: SparkSession
    root: str
    retention: Retention | None = None
    initial: dict[str, _ManifestEntry] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Store":
        """Open the store at `root`, defaulting to a new one in the session's scratch directory."""
        return cls(spark, root or new_scratch_path(spark, "store"))

    def child(self, name: str) -> "Store":
        """Return an independently versioned store in a subdirectory."""
        return Store(self.spark, f"{self.root}/{name}", self.retention)

    def adopting(self, name: str, path: str, schema: StructType) -> "Store":
        """Return a store whose version 0 includes external Parquet data as a copy-on-write table.

        This writes nothing, and has no effect once a version has been published.
        """
        entry = _ManifestEntry(schema=schema.jsonValue(), adopted_path=path)
        return replace(self, initial={**self.initial, name: entry})

    def current(self) -> "Version":
        """Return the latest published version, or version 0 (external tables only) if none exists."""
        versions_dir = HadoopPath(self.spark, f"{self.root}/_versions")
        version_number = versions_dir.entry_count()
        if version_number == 0:
            return Version(self, 0, self.initial, {})
        # Versions start at 1, so the manifest count is the latest unless old ones were deleted.
        if (
            self.manifest(version_number + 1).exists()
            or not self.manifest(version_number).exists()
        ):
            version_number = int(versions_dir.names()[-1].removesuffix(".json"))
        manifest = json.loads(self.manifest(version_number).read_text())
        entries = {
            name: _ManifestEntry(**entry) for name, entry in manifest["tables"].items()
        }
        return Version(self, version_number, entries, manifest["notes"])

    def manifest(self, version_number: int) -> HadoopPath:
        """Return a version's manifest file. Creating this file publishes the version."""
        return HadoopPath(self.spark, self.manifest_path(version_number))

    def manifest_path(self, version_number: int) -> str:
        """Return the path of a version's manifest."""
        return f"{self.root}/_versions/{version_number:010d}.json"

    def read(self, name: str, if_absent: StructType | str | None = None) -> DataFrame:
        """Read a table from the current version."""
        return self.current().read(name, if_absent)

    def draft(self) -> "Draft":
        """Start a draft of the next version."""
        return Draft(self.current())


@dataclass(frozen=True)
class Version:
    """A snapshot of the tables after one run, with metadata (`notes`) for the next run."""

    store: Store
    number: int
    entries: dict[str, _ManifestEntry]
    notes: dict

    def __contains__(self, name: str) -> bool:
        return name in self.entries

    def paths(self, name: str, only: Partitions | None = None) -> list[str]:
        """Return the data paths of a table or export."""
        entry = self.entries[name]
        if only is not None and not only.values:
            return []
        if entry.adopted_path:
            return [entry.adopted_path]
        return [f"{self.store.root}/{folder}" for folder in entry.folders_of(only)]

    def partition_values(self, name: str) -> set[str]:
        """Return the values of a partitioned table's non-empty partitions, as strings."""
        return {
            folder.rpartition("=")[2]
            for folder in self.entries.get(name, _ManifestEntry()).folders
        }

    def read(
        self,
        name: str,
        if_absent: StructType | str | None = None,
        only: Partitions | None = None,
        skip_damaged: bool = False,
    ) -> DataFrame:
        """Read a table. If an `if_absent` schema is given, a missing table is read as empty."""
        spark = self.store.spark
        if name not in self and if_absent is not None:
            return create_empty_df(spark, if_absent)
        entry = self.entries[name]
        schema = StructType.fromJson(entry.schema)
        paths = self.paths(name, only)
        if skip_damaged:
            paths = [path for path in paths if HadoopPath(spark, path).exists()]
        if not paths:
            return create_empty_df(spark, schema)
        reader = spark.read.schema(schema).option("ignoreCorruptFiles", skip_damaged)
        if not entry.partitioned_by:
            return reader.parquet(*paths)
        df = reader.option("basePath", f"{self.store.root}/{name}").parquet(*paths)
        return df.select(*schema.names)


class Draft:
    """An uncommitted version. Writes are invisible until `publish`; unchanged tables carry over."""

    def __init__(self, base: Version):
        self.base = base
        self.notes = dict(base.notes)
        self._entries = dict(base.entries)
        self._spark = base.store.spark
        self._root = base.store.root
        self._created: list[str] = []

    def replace(
        self, name: str, df: DataFrame, partitioning: Partitioning | None = None
    ) -> None:
        """Overwrite the whole table with `df`."""
        self._write(name, df, partitioning, kept=[])

    def append(
        self,
        name: str,
        df: DataFrame,
        partitioning: Partitioning | None = None,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df.hint("rebalance"),
    ) -> None:
        """Append rows to a table with the same partitioning.

        Every 8th append is compacted with the previous 7, every 64th with the previous 63, and so
        on. Both the directory count and write amplification therefore grow logarithmically with
        the number of appends. `combine` may reduce the rows being compacted.
        """
        partition_column = partitioning.name if partitioning else None
        entry = self._entries.get(name, _ManifestEntry(partitioned_by=partition_column))
        if entry.adopted_path or entry.partitioned_by != partition_column:
            raise ValueError(
                f"{name} is laid out differently, and can only be replaced"
            )
        folders_to_merge = entry.folders_to_merge()
        if folders_to_merge:
            recent_appends = replace(
                self.base, entries={name: replace(entry, folders=folders_to_merge)}
            )
            df = combine(recent_appends.read(name).unionByName(df))
        self._write(
            name,
            df,
            partitioning,
            entry.folders[: len(entry.folders) - len(folders_to_merge)],
        )
        self._entries[name] = replace(self._entries[name], appends=entry.appends + 1)

    def drop_partitions(self, name: str, partitions: Partitions) -> None:
        """Drop partitions from a table with the same partitioning. This only changes metadata."""
        entry = self._entries[name]
        dropped_folders = set(entry.folders_of(partitions))
        retained_folders = [
            folder for folder in entry.folders if folder not in dropped_folders
        ]
        self._entries[name] = replace(entry, folders=retained_folders)

    def replace_partitions(
        self, name: str, df: DataFrame, partitions: Partitions
    ) -> None:
        """Overwrite the given partitions with `df`, leaving the others unchanged."""
        entry = self._entries.get(name, _ManifestEntry())
        retained_folders = sorted(
            set(entry.folders) - set(entry.folders_of(partitions))
        )
        self._write(name, df, partitions.partitioning, retained_folders)

    def compact(self, name: str) -> None:
        """Compact the small files left by repeated appends into fewer, larger files.

        Tables partitioned by a derived value are skipped, since they are only ever overwritten.
        """
        entry = self.base.entries[name]
        partition_column = entry.partitioned_by
        if entry.schema is None:
            raise ValueError(f"{name} is an export, not a table")
        df = self.base.read(name)
        if partition_column is None:
            self.replace(name, df.hint("rebalance"))
        elif partition_column in df.columns:
            self.replace(name, df, Partitioning.by_date(partition_column))

    def export(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` to write files of any format to a new directory, and return its path."""
        folder = self._new_folder(name)
        write_fn(f"{self._root}/{folder}")
        self._entries[name] = _ManifestEntry([folder])
        return f"{self._root}/{folder}"

    def preview(self) -> Version:
        """Return a version that includes uncommitted writes, for deriving one table from another."""
        return Version(
            self.base.store, self.base.number + 1, dict(self._entries), self.notes
        )

    def publish(self) -> Version:
        """Atomically commit the draft's writes and `notes`."""
        version = self.preview()
        tables = {name: asdict(entry) for name, entry in version.entries.items()}
        manifest = json.dumps({"tables": tables, "notes": version.notes})
        staging_path = f"{self._root}/_staging/{uuid.uuid4().hex}.json"
        try:
            version.store.manifest(version.number).create_text(manifest, staging_path)
        except FileExistsError as error:
            raise ConcurrentPublishError(
                f"{error} was published by another run"
            ) from error
        if retention := version.store.retention:
            manifest_path = version.store.manifest_path(version.number)
            retention.created(
                self._root,
                [
                    manifest_path,
                    *(f"{self._root}/{folder}" for folder in self._created),
                ],
            )
            data_paths = [
                path for name in version.entries for path in version.paths(name)
            ]
            retention.published(self._spark, self._root, [manifest_path, *data_paths])
        return version

    def _new_folder(self, name: str) -> str:
        folder = f"{name}/run={self.base.number + 1}-{uuid.uuid4().hex}"
        self._created.append(folder)
        return folder

    def _write(
        self,
        name: str,
        df: DataFrame,
        partitioning: Partitioning | None,
        kept: list[str],
    ) -> None:
        folder = self._new_folder(name)
        path = f"{self._root}/{folder}"
        if partitioning is None:
            df.write.parquet(path)
            self._entries[name] = _ManifestEntry([*kept, folder], df.schema.jsonValue())
            return
        partition_column = partitioning.name
        # Rebalancing avoids small files while still splitting large partitions across tasks.
        rebalanced = df.withColumn(partition_column, partitioning.value).hint(
            "rebalance", partition_column
        )
        rebalanced.write.partitionBy(partition_column).parquet(path)
        children = HadoopPath(self._spark, path).names()
        new_folders = [
            f"{folder}/{child}"
            for child in children
            if child.startswith(f"{partition_column}=")
        ]
        self._created.extend(new_folders)
        self._entries[name] = _ManifestEntry(
            [*kept, *new_folders], df.schema.jsonValue(), partition_column
        )
