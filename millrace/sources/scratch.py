"""Materialize intermediate DataFrames to shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from millrace.session import is_local
from millrace.sources.files import StorageFolder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts as long as the application."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return StorageFolder(spark, base_dir).temporary_child(f"millrace-{purpose}")


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back.

    This truncates the lineage like `checkpoint()`, but downstream reads keep column pruning and
    predicate pushdown, and the optimizer gets accurate size statistics.
    """
    path = f"{create_scratch_folder(frame.sparkSession, 'stage')}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_bucketed(frame: DataFrame, key: str) -> DataFrame:
    """Like `materialize`, but bucketed by `key` so that later joins and aggregations on it avoid a shuffle.

    Each task writes one file per bucket it has rows for, so each input partition should contain only a few keys.
    """
    spark = frame.sparkSession
    table_name = f"millrace_stage_{uuid4().hex}"
    bucket_limits = map(
        spark.conf.get,
        ("spark.sql.shuffle.partitions", "spark.sql.sources.bucketing.maxBuckets"),
    )
    writer = frame.write.bucketBy(min(map(int, bucket_limits)), key)
    writer.saveAsTable(
        table_name,
        format="parquet",
        compression="zstd",
        path=f"{create_scratch_folder(spark, 'stage')}/rows",
    )
    # Bucketing metadata is only available through the catalog. Once the DataFrame is resolved, the external
    # table can be dropped; its files remain.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the `with` block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
