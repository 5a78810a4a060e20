"""Run streaming queries with the `availableNow` trigger."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

from millrace.session import is_local
from millrace.streaming.sinks import Sink

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_MIN_CLUSTER_PARTITIONS = 200
_stream_start_lock = Lock()


def run_available_now(*sinks: Sink) -> None:
    """Run the sinks' queries concurrently until they have processed all currently available files."""
    with ExitStack() as cleanup:
        queries = []
        with _stream_start_lock, _apply_stream_defaults(sinks[0].spark):
            for sink in sinks:
                writer = sink.writer().option(
                    "checkpointLocation", f"{sink.folder}/checkpoint"
                )
                queries.append(writer.trigger(availableNow=True).start())
                cleanup.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store options. A query copies them when it starts.

    The number of state partitions is fixed on the first run, so the cluster default leaves room to scale out.
    """
    cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        cores if is_local(spark) else max(_MIN_CLUSTER_PARTITIONS, 2 * cores)
    )
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
