"""Idempotent streaming sinks. Each micro-batch is applied exactly once, even if it is replayed after a restart."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import DataStreamWriter

from millrace.sources.files import StorageFolder
from millrace.sources.published import PublishedTable
from millrace.sources.scratch import cached
from millrace.streaming.event_log import EventLog

_BATCH_ID_COLUMN = "_batch"


class Sink(ABC):
    """Base class that ties a streaming DataFrame to the folder holding its checkpoint and output tables."""

    def __init__(self, rows: DataFrame, folder: str) -> None:
        self.rows = rows
        self.folder = folder
        self.spark = rows.sparkSession

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer, with no checkpoint location or trigger set."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], self.rows.schema)


class MergeOnReadTable:
    """A table with one row per key, built by merging per-batch changes at read time.

    Each batch writes only its own changes, without looking up existing rows. `combine` holds the aggregates that
    merge a key's changes; by default the latest change wins. Compaction is tiered: every `fan_in` batches are
    compacted into one part, every `fan_in` of those into a larger one, and so on. Both the number of parts and
    write amplification are therefore logarithmic in the number of batches.
    """

    def __init__(
        self,
        table: PublishedTable,
        keys: Sequence[str],
        combine: Sequence[Column] = (),
        fan_in: int = 16,
    ) -> None:
        self.table = table
        self.keys = list(keys)
        self.combine = combine
        self.fan_in = fan_in

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return self.table.current().facts.get("batch", -1)

    def upsert(self, changes: DataFrame, batch: int) -> None:
        """Write a batch's changes, which must contain at most one row per key."""
        if batch <= self.last_batch():
            # A replayed batch must still be evaluated, or Spark would not commit its state store updates.
            changes.write.save(format="noop", mode="append")
            return
        compaction_span = 1
        while (batch + 1) % (compaction_span * self.fan_in) == 0:
            compaction_span *= self.fan_in
        parts_to_compact = [
            part
            for part in self.table.current().parts
            if int(part) > batch - compaction_span
        ]
        rows = changes.withColumn(_BATCH_ID_COLUMN, lit(batch).cast("long"))
        if parts_to_compact:
            rows = self._merged(self.table.read(parts_to_compact).unionByName(rows))
        self.table.put(str(batch), rows, instead_of=parts_to_compact, batch=batch)

    def read(self) -> DataFrame:
        """Return the current merged row for each key."""
        changes = self.table.read()
        return (
            changes if len(self.table.current().parts) == 1 else self._merged(changes)
        ).drop(_BATCH_ID_COLUMN)

    def _merged(self, changes: DataFrame) -> DataFrame:
        latest_values = [
            max_by(name, _BATCH_ID_COLUMN).alias(name)
            for name in changes.columns
            if name not in (*self.keys, _BATCH_ID_COLUMN)
        ]
        merged = changes.groupBy(*self.keys).agg(
            *(self.combine or latest_values),
            F.max(_BATCH_ID_COLUMN).alias(_BATCH_ID_COLUMN),
        )
        return merged.select(changes.columns)


class AppendSink(Sink):
    """Appends a stream's rows to a Parquet table using Spark's built-in file sink."""

    def writer(self) -> DataStreamWriter:
        return self.rows.writeStream.format("parquet").option(
            "path", f"{self.folder}/rows"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.rows.schema).parquet(f"{self.folder}/rows")

    def follow(self, files_per_batch: int | None) -> DataFrame:
        """Read the sink's output as a streaming DataFrame."""
        options = (
            {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
        )
        return (
            self.spark.readStream.schema(self.rows.schema)
            .options(**options)
            .parquet(f"{self.folder}/rows")
        )


class UpsertSink(Sink):
    """Upserts the results of a streaming aggregation whose state is managed by Spark."""

    def __init__(self, rows: DataFrame, folder: str, keys: Sequence[str]) -> None:
        super().__init__(rows, folder)
        self.stored = MergeOnReadTable(
            PublishedTable(self.spark, f"{folder}/rows"), keys
        )

    def writer(self) -> DataStreamWriter:
        return self.rows.writeStream.outputMode("update").foreachBatch(
            self.stored.upsert
        )

    def read(self) -> DataFrame:
        return self.stored.read() if self.stored.last_batch() >= 0 else self._no_rows()


class DeduplicatingAggregateSink(Sink):
    """Maintains aggregates over a stream, deduplicating identical rows however far apart they arrive.

    `summarise` computes partial aggregates per key, and `combine` holds the expressions that merge them.
    """

    def __init__(
        self,
        rows: DataFrame,
        folder: str,
        *,
        dated_by: str,
        keys: Sequence[str],
        summarise: Callable[[DataFrame], DataFrame],
        combine: Sequence[Column],
    ) -> None:
        super().__init__(rows, folder)
        self.summarise = summarise
        self.log = EventLog(self.spark, f"{folder}/events", dated_by)
        self.stored = MergeOnReadTable(
            PublishedTable(self.spark, f"{folder}/rows"), keys, combine
        )

    def writer(self) -> DataStreamWriter:
        return self.rows.writeStream.foreachBatch(self.add)

    def add(self, batch_df: DataFrame, batch: int) -> None:
        """Deduplicate a batch against the event log and merge the new rows into the stored aggregates."""
        with cached(batch_df.subtract(self.log.earlier(batch_df, batch))) as new_events:
            self.stored.upsert(self.summarise(new_events), batch)
            self.log.record(new_events, batch)

    def read(self) -> DataFrame:
        return (
            self.stored.read()
            if self.stored.last_batch() >= 0
            else self.summarise(self._no_rows())
        )


class SelfJoinSink(Sink):
    """Maintains an incremental self-join of a stream, however late either side of a match arrives.

    `pair` joins two DataFrames of events. The dates of matching events must be at most `within_days` apart.
    """

    def __init__(
        self,
        rows: DataFrame,
        folder: str,
        *,
        dated_by: str,
        within_days: int,
        pair: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        super().__init__(rows, folder)
        self.within_days, self.pair = within_days, pair
        self.log = EventLog(self.spark, f"{folder}/events", dated_by)

    def writer(self) -> DataStreamWriter:
        return self.rows.writeStream.foreachBatch(self.append)

    def append(self, batch_df: DataFrame, batch: int) -> None:
        """Write the matches that involve a batch's new events. A replayed batch overwrites its previous output."""
        self.log.record(batch_df, batch)
        seen_events = self.log.earlier(batch_df, batch, self.within_days).distinct()
        new_events = batch_df.subtract(seen_events)
        pairs = self.pair(new_events, new_events.union(seen_events)).union(
            self.pair(seen_events, new_events)
        )
        PublishedTable(self.spark, f"{self.folder}/rows/batch-{batch}").put(
            "pairs", pairs
        )

    def read(self) -> DataFrame:
        folder = f"{self.folder}/rows"
        batch_tables = (
            PublishedTable(self.spark, f"{folder}/{name}")
            for name in StorageFolder(self.spark, folder).names()
        )
        paths = [path for table in batch_tables for path in table.locations().values()]
        return self.spark.read.schema(
            self.pair(self._no_rows(), self._no_rows()).schema
        ).parquet(*paths)
