"""State of streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_state_on_disk(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query whose state grows with the number of keys, and keep that state on disk rather than on the heap.

    The provider is fixed in the checkpoint when a query first starts, so the session's own setting is restored.
    """
    spark = writer._spark
    previous = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        if previous is None:
            spark.conf.unset(PROVIDER)
        else:
            spark.conf.set(PROVIDER, previous)
