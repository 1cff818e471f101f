"""Shared infrastructure for streaming jobs: triggers, checkpoints and exactly-once sinks."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from peakpay.operators.checks import all_non_null
from peakpay.session import overridden

# State grows with the number of employees or records, so store it in RocksDB rather than on the heap.
# Changelog checkpointing uploads only each batch's changes, and disabling row counts avoids a lookup per write.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class RunningJob:
    """A handle to a job's streaming queries. ``read`` returns the currently stored result."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until the job terminates and return its result. If one query fails, the others are stopped."""
        try:
            active_queries = list(self.queries)
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


class StreamJob:
    """Registers the sinks of a job stored under ``folder`` and starts them together.

    With a trigger ``interval`` such as ``"1 minute"``, the job runs until it is stopped. Without one, it
    processes all available input and terminates.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self._spark, self._folder = spark, folder
        self._trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        self._outputs: dict[str, DataStreamWriter] = {}

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def append(self, name: str, df: DataFrame) -> Callable[[], DataFrame]:
        """Append a stream to the Snappy Parquet table ``name`` and return a function that reads the table."""
        self._outputs[name] = df.writeStream.format("parquet").options(
            path=self.path(name), compression="snappy"
        )
        return lambda: self._spark.read.schema(df.schema).parquet(self.path(name))

    def quarantine_incomplete(
        self, df: DataFrame, required_columns: Sequence[str]
    ) -> DataFrame:
        """Append rows with a null in any required column to the ``quarantine`` table and return the rest."""
        self.append("quarantine", df.filter(~all_non_null(required_columns)))
        return df.filter(all_non_null(required_columns))

    def each_batch(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Pass each micro-batch's new or updated rows to ``process_batch``, which must be idempotent."""
        self._outputs[name] = df.writeStream.outputMode("update").foreachBatch(
            process_batch
        )

    def each_new_batch(
        self,
        name: str,
        df: DataFrame,
        write: Callable[[DataFrame, int], None],
        is_committed: Callable[[int], bool],
    ) -> None:
        """Like :meth:`each_batch`, but skip the write for batch IDs that the target table has already committed."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if is_committed(batch_id):
                # Spark commits a batch's state only when all its rows have been computed, even on replay.
                batch_df.write.format("noop").mode("append").save()
            else:
                write(batch_df, batch_id)

        self.each_batch(name, df, process_batch)

    def start(self, read_result: Callable[[], DataFrame]) -> RunningJob:
        """Start one query per sink, each with its own checkpoint.

        Each query copies the session config at startup, with defaults applied for unset state store options.
        """
        settings = {
            key: self._spark.conf.get(key, default)
            for key, default in _STATE_DEFAULTS.items()
        }
        queries = []
        with overridden(self._spark, settings), ExitStack() as on_failure:
            for name, writer in self._outputs.items():
                query = writer.trigger(**self._trigger).start(
                    checkpointLocation=self.path(f"_checkpoints/{name}")
                )
                on_failure.callback(query.stop)
                queries.append(query)
            on_failure.pop_all()
        return RunningJob(queries, read_result)
