"""Crash-safe stored tables that are written incrementally in batches.

Each batch is one Parquet folder, which is committed only once a small manifest lists it. The manifest tracks only the
live folders and the latest labels, so the cost of adding a batch does not grow with the table's history. Each table
supports a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from vouchmark.operators.sieve import bloom_anti_join
from vouchmark.sources.files import Location
from vouchmark.workspace import compressed_writer

# A stream only ever replays its last batch. This many labels also cover several years of daily loads.
REMEMBERED_LABELS = 2_000
# Spark broadcasts the keys of later batches up to about this size. Above it, it would shuffle the entire oldest batch.
MAX_BROADCAST_BYTES = 10 * 2**20

_COMPACTED = "compacted"
_BATCH_COLUMN = "_batch"

RowFilter = Callable[[DataFrame], DataFrame]


def _select_all(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class _Manifest:
    """``live`` lists the data folders, oldest first. ``newest`` is the last label's folder, even if no longer live."""

    number: int = 0
    live: list[str] = field(default_factory=list)
    labels: list[str] = field(default_factory=list)
    newest: str = ""
    schema: str = ""


class AppendTable:
    """An append-only table that contains the union of all its batches.

    When the table reaches ``compact_every`` live folders, the recent ones are compacted into one, along with each
    older folder that is at most four times their size. Each row is therefore rewritten a logarithmic number of times.
    A folder written by this instance is deleted one compaction after it was superseded, giving readers time to finish.
    Folders from earlier runs are never deleted; ``unused_folders`` lists those that are safe to delete.

    Compacted rows are sorted by ``cluster_by``, so filters on that column can skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        compact_every: int = 50,
        cluster_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._cluster_by = cluster_by
        self._folder = folder
        self._compact_every = compact_every
        self._written: set[str] = set()
        self._superseded: set[str] = set()

    def labels(self) -> list[str]:
        """Return the labels of the latest batches, oldest first."""
        return self._manifest().labels

    def add(self, label: str, rows: DataFrame) -> bool:
        """Write a batch unless its label is already in ``labels``. Return whether the batch was written."""
        manifest = self._manifest()
        if label in manifest.labels:
            return False
        name = self._write(manifest, label, rows)
        labels = [*manifest.labels, label][-REMEMBERED_LABELS:]
        schema = manifest.schema or rows.schema.json()
        self._commit(
            replace(
                manifest,
                live=[*manifest.live, name],
                labels=labels,
                newest=name,
                schema=schema,
            )
        )
        if len(manifest.live) + 1 >= self._compact_every:
            self._fold(self._folders_worth_folding())
        return True

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later batches don't affect the returned DataFrame."""
        manifest = self._manifest()
        return self._rows(manifest, manifest.live)

    def read_newest(self) -> DataFrame:
        """Return the rows of the most recently added batch."""
        manifest = self._manifest()
        return self._scan(manifest, [manifest.newest]).drop(_BATCH_COLUMN)

    def compact(self) -> None:
        """Compact all batches into one."""
        self._fold(len(self._manifest().live))

    def unused_folders(self) -> list[str]:
        """Return the folders that were superseded or orphaned by an interrupted write, and are no longer read."""
        manifest = self._manifest()
        referenced = {*manifest.live, manifest.newest}
        return [
            name
            for name in self._at("").children()
            if name[0].isdigit() and name not in referenced
        ]

    def _rows(self, manifest: _Manifest, names: Sequence[str]) -> DataFrame:
        return self._scan(manifest, names).drop(_BATCH_COLUMN)

    def _folders_worth_folding(self) -> int:
        sizes = [self._at(name).size() for name in self._manifest().live]
        count = max(2, len(sizes) // 2)
        while count < len(sizes) and sizes[-count - 1] <= 4 * sum(sizes[-count:]):
            count += 1
        return count

    def _fold(self, count: int) -> None:
        manifest = self._manifest()
        if count < 2:
            return
        rows = self._rows(manifest, manifest.live[-count:])
        name = self._write(
            manifest,
            _COMPACTED,
            rows.orderBy(self._cluster_by) if self._cluster_by else rows,
        )
        self._commit(replace(manifest, live=[*manifest.live[:-count], name]))
        for stale_folder in self._superseded - {manifest.newest}:
            self._at(stale_folder).remove()
            self._written.remove(stale_folder)
        self._superseded = self._written - {*manifest.live[:-count], name}

    def _write(self, manifest: _Manifest, label: str, rows: DataFrame) -> str:
        name = f"{manifest.number + 1:09d}-{label}-{uuid.uuid4().hex[:8]}"
        compressed_writer(
            rows.withColumn(_BATCH_COLUMN, lit(manifest.number + 1))
        ).parquet(f"{self._folder}/{name}")
        self._written.add(name)
        return name

    def _commit(self, manifest: _Manifest) -> None:
        """Write the manifest, alternating between two files so an interrupted write leaves the previous one intact."""
        number = manifest.number + 1
        self._at(f"manifest-{number % 2}.json").write_text(
            json.dumps(asdict(manifest) | {"number": number})
        )

    def _manifest(self) -> _Manifest:
        valid_manifests = [_Manifest()]
        for slot in range(2):
            with suppress(json.JSONDecodeError):
                valid_manifests.append(
                    _Manifest(
                        **json.loads(self._at(f"manifest-{slot}.json").read_text())
                    )
                )
        return max(valid_manifests, key=lambda manifest: manifest.number)

    def _scan(self, manifest: _Manifest, names: Sequence[str]) -> DataFrame:
        if not manifest.live:
            raise FileNotFoundError(f"No batch has been stored in {self._folder}.")
        schema = StructType.fromJson(json.loads(manifest.schema)).add(
            _BATCH_COLUMN, "integer"
        )
        return self._spark.read.schema(schema).parquet(
            *(f"{self._folder}/{name}" for name in names)
        )

    def _at(self, name: str) -> Location:
        return Location(self._spark, f"{self._folder}/{name}")


class KeyedTable(AppendTable):
    """An upsert table in which each batch replaces all stored rows for the keys it contains.

    With ``version`` columns, each key instead keeps the rows with the highest version across all batches, so batch
    order doesn't matter. Null is treated as a regular key value.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        version: Sequence[str] = (),
        compact_every: int = 50,
        cluster_by: str | None = None,
    ) -> None:
        super().__init__(spark, folder, compact_every, cluster_by)
        self._key = key
        self._version = version

    def read(self, only: RowFilter = _select_all) -> DataFrame:
        """Return the current rows. ``only`` is an optional filter on the key columns, applied at scan time."""
        manifest = self._manifest()
        return self._rows(manifest, manifest.live, only)

    def _rows(
        self, manifest: _Manifest, names: Sequence[str], only: RowFilter = _select_all
    ) -> DataFrame:
        """Merge batches on read. In the oldest batch, usually most of the table, only changed keys are compared."""
        base_df = only(self._scan(manifest, names[:1]))
        if len(names) == 1:
            return base_df.drop(_BATCH_COLUMN)
        key = struct(*self._key)
        rank = struct(*self._version, _BATCH_COLUMN)
        changes_df = only(self._scan(manifest, names[1:]))
        changed_keys = changes_df.select(key.alias("_key")).distinct()
        key_matches = key == col("_key")
        if self._version:
            changes_df = changes_df.unionByName(
                base_df.join(changed_keys, key_matches, "left_semi")
            )
        max_ranks = changes_df.groupBy(key.alias("_key")).agg(
            F.max(rank).alias("_rank")
        )
        latest_df = changes_df.join(
            max_ranks, key_matches & (rank == col("_rank")), "left_semi"
        )
        if sum(self._at(name).size() for name in names[1:]) <= MAX_BROADCAST_BYTES:
            unchanged_df = base_df.join(changed_keys, key_matches, "left_anti")
        else:
            unchanged_df = bloom_anti_join(
                base_df.withColumn("_key", key), changed_keys
            ).drop("_key")
        return unchanged_df.unionByName(latest_df).drop(_BATCH_COLUMN)
