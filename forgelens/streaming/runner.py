"""Helpers to start streaming queries checkpointed in the warehouse and await their termination."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forgelens.session import get_parallelism
from forgelens.sources.scratch import staged

BatchHandler = Callable[[DataFrame, int], None]

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_settings_lock = threading.Lock()


def start_append_stream(
    df: DataFrame, warehouse: str, name: str, interval: str | None = None
) -> StreamingQuery:
    """Append each row exactly once to the Parquet table ``<warehouse>/<name>``.

    With a trigger ``interval`` such as ``"1 minute"`` the query keeps running; otherwise it processes
    the data available at startup and stops.
    """
    writer = df.writeStream.format("parquet").option("path", f"{warehouse}/{name}")
    return _start(df, writer, warehouse, name, interval)


def start_update_stream(
    df: DataFrame,
    handler: BatchHandler,
    warehouse: str,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch's new or updated rows and its batch id.

    Each batch is first staged in the shared folder, so it is computed and its state committed exactly
    once, however often ``handler`` reads it. Staging also lets ``handler`` use adaptive query execution,
    which is disabled in the stream's own session. The last batch may be replayed after a restart, so
    ``handler`` must write with ``StoredTable.replace_once``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, df.sparkSession) as staged_df:
            handler(staged_df, batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start(df, writer, warehouse, name, interval)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def _start(
    df: DataFrame,
    writer: DataStreamWriter,
    warehouse: str,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _session_defaults(df.sparkSession, _state_settings(df.sparkSession)):
        return writer.option(
            "checkpointLocation", f"{warehouse}/checkpoints/{name}"
        ).start()


@contextmanager
def _session_defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store defaults, which the session can override. They are fixed for the lifetime of a query."""
    return {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
    }
