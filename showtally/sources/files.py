"""File utilities for any file system that Spark is configured to use."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


class HadoopPath:
    """A file or directory, accessed via the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching file and directory paths."""
        jvm = self._spark._jvm
        statuses = self._system.globStatus(self._path)
        if not statuses:
            return []
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch all paths in one Py4J call; iterating would take several round trips per path.
        return (
            getattr(jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def entry_count(self) -> int:
        """Count the directory's entries, or return 0 if it is missing. Much cheaper than `names`."""
        return len(self._system.listStatus(self._path)) if self.exists() else 0

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, text: str, staging_path: str) -> None:
        """Create a file atomically by writing it to `staging_path` and renaming it."""
        staging = HadoopPath(self._spark, staging_path)
        staging.create(text.encode())
        self._system.mkdirs(self._path.getParent())
        if self.exists() or not self._system.rename(staging._path, self._path):
            raise FileExistsError(self._text)

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths that the caller has just created."""
        self._system.delete(self._path, True)


def list_paths(spark: SparkSession, pattern: str) -> DataFrame:
    """Return all paths matching a glob in a `file` column, including empty files and directories."""
    paths = pa.array(HadoopPath(spark, pattern).matches(), pa.string())
    return spark.createDataFrame(pa.table({"file": paths}))
