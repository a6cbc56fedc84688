"""Base class and helpers for streaming jobs that apply micro-batches to versioned tables exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from callweave.sources import scratch
from callweave.sources.scratch import Stored
from callweave.sources.versioned import VersionedTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def batch_version(batch_id: int) -> str:
    """Return the table version that a micro-batch writes."""
    return f"{batch_id + 1:012d}"


# Version of the initial data that a job writes before its first micro-batch.
INITIAL_VERSION = batch_version(-1)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


class StreamJob:
    """A streaming job that stores its checkpoints and tables under ``folder``.

    With a trigger ``interval`` such as '1 minute' it keeps running; otherwise it processes available data and stops.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.interval = interval

    def _table(
        self, name: str, schema: str, *key: str, **aggregations: Callable[[str], Column]
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, key, aggregations
        )

    def _write(
        self, name: str, stream: DataFrame, table: VersionedTable
    ) -> StreamingQuery:
        """Write a stateful stream's new and updated rows to ``table``. State is off-heap in RocksDB by default."""

        def write_batch(batch_df: DataFrame, version: str) -> None:
            if version in table.versions():
                # A replayed batch must still be executed so that Spark rebuilds its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.add(batch_df, version)

        unset_keys = [
            key for key in _STATE_SETTINGS if self.spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            self.spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            return self._start(name, stream, write_batch)
        finally:
            # Safe to restore the session config: the started query has its own copy.
            for key in unset_keys:
                self.spark.conf.unset(key)

    def _process(
        self, name: str, stream: DataFrame, handler: Callable[[Stored, str], None]
    ) -> StreamingQuery:
        """Call ``handler(batch, version)`` at least once for each non-empty micro-batch.

        The batch is materialized and loaded in the job's own session. This allows repeated reads and
        adaptive query execution, which is disabled in a streaming query's session.
        """

        def process_batch(batch_df: DataFrame, version: str) -> None:
            with scratch.scope(self.spark):
                batch = scratch.store(batch_df).in_session(self.spark)
                if batch.n_rows:
                    handler(batch, version)

        return self._start(name, stream, process_batch)

    def _start(
        self, name: str, stream: DataFrame, handler: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: handler(batch_df, batch_version(batch_id))
            )
            .option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
        )
