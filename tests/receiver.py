"""A fake external collection that logs calls to a directory and replays them to list its items."""

import json
import sys
import time
from dataclasses import dataclass
from pathlib import Path

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class FolderReceiver:
    """Fake connection that also acts as its own connection factory.

    Raises PermissionError for the (site_id, operation) pairs in `refused`.
    """

    folder: Path
    refused: tuple[tuple[int, str], ...] = ()

    def __call__(self) -> "FolderReceiver":
        (self.folder / f"{time.time_ns()}.opened").touch()
        return self

    def close(self) -> None:
        (self.folder / f"{time.time_ns()}.closed").touch()

    def send(self, call: dict) -> list[dict] | None:
        if (call["site_id"], call["operation"]) in self.refused:
            raise PermissionError
        temp_path = self.folder / f"{time.time_ns()}-{call['call_id']}"
        temp_path.write_text(json.dumps(call, default=str))
        temp_path.rename(temp_path.with_suffix(".call"))
        return (
            self.items(call["site_id"], call["feed"])
            if call["operation"] == "list"
            else None
        )

    def count(self, event: str) -> int:
        """Return the number of `opened` or `closed` connection events."""
        return len(list(self.folder.glob(f"*.{event}")))

    def calls(self, site_id: int, feed: str = "lineup") -> list[dict]:
        """Return the calls logged for a site and feed, in chronological order."""
        calls = (
            json.loads(path.read_text()) for path in sorted(self.folder.glob("*.call"))
        )
        return [
            call for call in calls if (call["site_id"], call["feed"]) == (site_id, feed)
        ]

    def items(self, site_id: int, feed: str = "lineup") -> list[dict]:
        """Replay the calls from published runs and return the resulting items.

        Raises KeyError if a call updates or deletes an unknown item ID.
        """
        calls, items = self.calls(site_id, feed), {}
        published_run_ids = {
            call["run_id"] for call in calls if call["operation"] == "publish"
        }
        published_calls = (
            call for call in calls if call["run_id"] in published_run_ids
        )
        rows = [row for call in published_calls for row in call.get("rows", [])]
        for index, row in enumerate(rows):
            if row["item_id"] is None:
                items[f"own-{index}"] = {"slug": row["slug"], **row["record"]}
            elif row["record"]:
                items[row["item_id"]] |= row["record"]
            else:
                del items[row["item_id"]]
        return [{"item_id": item_id, **item} for item_id, item in items.items()]
