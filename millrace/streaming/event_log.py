"""Persisted event history for streaming operations that need unbounded lookback.

Without a watermark, `dropDuplicates` and stream-stream joins would keep every event in executor state
indefinitely and send all rows of a hot key to one task. A Parquet table is cheaper to store, can be pruned to
the dates a micro-batch needs, and is used in regular batch joins, where Spark can split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode_outer,
    lit,
    sequence,
    trunc,
)

from millrace.sources.files import StorageFolder


class EventLog:
    """An event table partitioned by week of the `dated_by` column, on which related events must have nearby dates.

    A replayed batch appends its events again, so readers must tolerate duplicates.
    """

    def __init__(self, spark: SparkSession, path: str, dated_by: str) -> None:
        self._spark = spark
        self._folder = path
        self._day = col(dated_by)

    def record(self, events: DataFrame, batch_id: int) -> None:
        """Append a batch's events to the log."""
        rows = events.withColumns(
            {"batch": lit(batch_id).cast("long"), "week": _week_partition(self._day)}
        )
        rows.hint("rebalance", "week").write.partitionBy("week").parquet(
            self._folder, mode="append"
        )

    def earlier(
        self, events: DataFrame, batch_id: int, within_days: int = 0
    ) -> DataFrame:
        """Read events of previous batches from the week partitions within `within_days` of any date in `events`."""
        dates = events.select(self._day).distinct()
        nearby_date = explode_outer(
            sequence(date_sub(self._day, within_days), date_add(self._day, within_days))
        )
        weeks = (
            dates.select(nearby_date.alias("nearby"))
            .select(_week_partition(col("nearby")))
            .distinct()
            .collect()
        )
        existing_partitions = filter(
            StorageFolder(self._spark, self._folder).has,
            (f"week={week}" for (week,) in weeks),
        )
        reader = self._spark.read.schema(
            events.withColumn("batch", lit(batch_id).cast("long")).schema
        )
        logged_events = reader.parquet(
            *(f"{self._folder}/{partition}" for partition in existing_partitions)
        )
        return logged_events.where(col("batch") < batch_id).drop("batch")


def _week_partition(date_col: Column) -> Column:
    return coalesce(trunc(date_col, "week").cast("string"), lit("undated"))
