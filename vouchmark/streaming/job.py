"""Base class and shared helpers for streaming jobs.

The exports have no bound on late data, so no job sets a watermark or drops late rows. State therefore grows with the
number of keys and is kept off-heap in RocksDB. A job's checkpoint and tables are stored together in its folder, so
restarting the job on that folder resumes it without losing or duplicating data.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, explode, expr, sequence, unix_date
from pyspark.sql.streaming import StreamingQuery

from vouchmark.session import unless_set
from vouchmark.sources.schemas import TABLES
from vouchmark.sources.store import AppendTable, KeyedTable

# Process a backlog in batches of bounded size. Without maxFileAge, Spark would ignore an incoming file that is
# a week older than the newest one.
FILE_OPTIONS = {
    "recursiveFileLookup": "true",
    "maxBytesPerTrigger": 32 * 2**30,
    "maxFileAge": "36500d",
}

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query that writes its micro-batches to a stored table.

    ``inputs`` names the tables that are read as streams. With a ``key``, the query is an aggregation and each batch
    is upserted by that key; without one, batches are appended. Jobs that read back stored rows filter them by the date
    in their ``cluster_by`` column.
    """

    inputs: tuple[str, ...]
    key: tuple[str, ...] = ()
    cluster_by: str | None = None

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        table_factory = partial(KeyedTable, key=self.key) if self.key else AppendTable
        self.table = table_factory(spark, f"{folder}/table", cluster_by=self.cluster_by)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming query from one stream of raw rows per input."""

    def result(self) -> DataFrame:
        """Return the job's current results."""
        return self.table.read()

    def arrivals(self, input_dir: str) -> list[DataFrame]:
        """Return one stream per input, reading the Parquet files that land in ``<input_dir>/<table>``."""
        return [
            self.spark.readStream.schema(TABLES[name].ddl)
            .options(**FILE_OPTIONS)
            .parquet(f"{input_dir}/{name}")
            for name in self.inputs
        ]

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, e.g. ``"1 minute"``. If unset, stop after the backlog."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update" if self.key else "append")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(
                lambda batch, batch_id: self.store(f"batch-{batch_id}", batch)
            )
        )
        # A query copies the session config when it starts, so the settings can be reverted afterwards.
        with unless_set(self.spark, _STATE_STORE_SETTINGS):
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, input_dir: str) -> None:
        """Process the files that have landed since the last run, then stop."""
        self.start(*self.arrivals(input_dir)).awaitTermination()

    def store(self, label: str, batch: DataFrame) -> None:
        """Write a batch idempotently. After a restart, Spark may replay the last batch under the same label."""
        if not self.table.add(label, batch):
            # The rows are already stored, but the query's state only advances when the batch is computed.
            batch.write.format("noop").mode("append").save()


def build_batch_day_filter(
    batch: DataFrame, days_before: int = 0, days_after: int = 0
) -> Column:
    """Build a scan filter for ``day`` values within the given range of a batch's days. Dates are few enough to list."""
    day = unix_date("day")
    days_df = (
        batch.select("day")
        .distinct()
        .select(explode(sequence(day - days_before, day + days_after)).alias("number"))
    )
    epoch_days = days_df.agg(collect_set("number")).first()[0]
    return expr(
        f"day IN ({', '.join(f'date_from_unix_date({epoch_day})' for epoch_day in epoch_days) or 'NULL'})"
    )
