"""Version retention, so that a long-running job can clean up its own superseded output."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import SparkSession

from showtally.sources.files import HadoopPath


class Retention:
    """Retains the latest `max_versions` versions of each store and deletes unreferenced paths.

    Only paths registered as created by this process are deleted. External input and the output
    of earlier runs are therefore kept regardless of age.
    """

    def __init__(self, max_versions: int):
        if max_versions < 2:
            raise ValueError(
                "keep at least 2 versions, so that a reader can finish the last one"
            )
        self._versions = max_versions
        self._created: dict[str, set[str]] = defaultdict(set)
        self._listed: dict[str, list[set[str]]] = defaultdict(list)

    def created(self, root: str, paths: Iterable[str]) -> None:
        """Register newly created files and directories in the store at `root`."""
        self._created[root].update(paths)

    def published(self, spark: SparkSession, root: str, paths: Iterable[str]) -> None:
        """Register a new version's paths and delete those that no retained version references."""
        referenced_paths = {
            ref for path in paths for ref in (path, path.rpartition("/")[0])
        }
        self._listed[root] = [*self._listed[root], referenced_paths][-self._versions :]
        for path in self._created[root].difference(*self._listed[root]):
            HadoopPath(spark, path).remove()
            self._created[root].remove(path)
