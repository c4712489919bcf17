"""Detection of incoming hidden files, which Spark's file source skips."""

from __future__ import annotations

import json
import logging
import threading
import time
import uuid
from collections.abc import Iterator
from itertools import count, takewhile

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from vouchmark.sources.files import Location
from vouchmark.sources.listing import HiddenFiles

_FILES_PER_NOTIFICATION = 10_000
_MIN_POLL_INTERVAL_SECONDS = 0.2


class HiddenFileWatcher:
    """Publishes each hidden CSV file in a table's input folder once, in numbered notifications that trigger a stream.

    Uploaders use hidden names for files they are still writing, so a file is published only after its name and contents
    have been unchanged for ``settle_seconds``. A file that is renamed sooner is ingested only under its new name.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        table: str,
        folder: str,
        settle_seconds: float,
    ) -> None:
        self.inbox = input_dir
        self.notices = f"{folder}/notices"
        self._spark = spark
        self._settle_seconds = settle_seconds
        self._files = HiddenFiles(spark, input_dir, ".csv", [table])
        self._receipts = f"{folder}/receipts"
        Location(spark, self.notices).make_folder()
        self._count = sum(
            name.isdigit() for name in Location(spark, self.notices).children()
        )
        self._announced = {
            name
            for notification_id in range(self._count)
            for name in self._names_in(notification_id)
        }

    def announce(self) -> float:
        """Publish notifications for new, stable files. Return the seconds until all remaining files may be stable."""
        new_files = [name for name in self._files.find() if name not in self._announced]
        mtimes = {
            name: Location(self._spark, f"{self.inbox}/{name}").modified_at()
            for name in new_files
        }
        delays = {
            name: mtime + self._settle_seconds - time.time()
            for name, mtime in mtimes.items()
            if mtime is not None
        }
        stable_files = [
            name
            for name, delay in delays.items()
            if delay <= 0 or not self._settle_seconds
        ]
        for start in range(0, len(stable_files), _FILES_PER_NOTIFICATION):
            file_names = stable_files[start : start + _FILES_PER_NOTIFICATION]
            temp_file = Location(self._spark, f"{self.notices}/_{uuid.uuid4().hex}")
            temp_file.write_text(json.dumps(file_names))
            temp_file.rename(f"{self.notices}/{self._count}")
            self._count += 1
            self._announced.update(file_names)
        return min(max([0, *delays.values()]), self._settle_seconds)

    def announce_backlog(self) -> None:
        """Publish notifications for existing files, waiting once for recently modified files to stabilize."""
        if delay := self.announce():
            time.sleep(delay)
            self.announce()

    def announce_while(self, query: StreamingQuery) -> None:
        """Poll in the background while the query is active, so hidden files trigger a batch without other input."""

        def poll() -> None:
            while query.isActive:
                try:
                    self.announce()
                except (OSError, Py4JJavaError, PySparkException):
                    logging.getLogger(__name__).exception(
                        "Could not look for hidden files; trying again."
                    )
                time.sleep(max(self._settle_seconds, _MIN_POLL_INTERVAL_SECONDS))

        threading.Thread(target=poll, name="hidden-arrivals", daemon=True).start()

    def unloaded(self) -> Iterator[tuple[int, list[str]]]:
        """Yield the id and files of each pending notification. Each is acknowledged when the next is requested."""
        for notification_id in takewhile(
            lambda n: self._notice(n).exists(), count(self._loaded_count())
        ):
            file_names = self._names_in(notification_id)
            yield notification_id, [
                name
                for name in file_names
                if Location(self._spark, f"{self.inbox}/{name}").exists()
            ]
            self._receipt(notification_id).write_text("")

    def _loaded_count(self) -> int:
        return next(
            (n for n in range(self._count, 0, -1) if self._receipt(n - 1).exists()), 0
        )

    def _notice(self, notification_id: int) -> Location:
        return Location(self._spark, f"{self.notices}/{notification_id}")

    def _receipt(self, notification_id: int) -> Location:
        return Location(self._spark, f"{self._receipts}/{notification_id}")

    def _names_in(self, notification_id: int) -> list[str]:
        return json.loads(self._notice(notification_id).read_text())
