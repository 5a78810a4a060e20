"""Atomic, versioned publishing of job output.

A run writes to a new folder under `data/`, then commits a numbered manifest under `releases/` that lists
the active folders. Readers use the highest-numbered manifest. Nothing is overwritten or deleted, so a run
that fails at any point leaves the previous release readable. Each output supports one writer at a time.
"""

from __future__ import annotations

import json
import os
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.sources.files import StorageFolder
from millrace.sources.schemas import check_schema
from millrace.sources.scratch import create_scratch_folder

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class ReleaseManifest:
    """A release's number, the folder of each partition or table (`parts`), and job metadata (`facts`)."""

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)


def resolve_job_folder(spark: SparkSession, output: str | None, job: str) -> str:
    """Return the job's output path: `<output>/<job>`, or a new scratch folder if `output` is None."""
    return (
        create_scratch_folder(spark, job)
        if output is None
        else f"{os.fspath(output).rstrip('/')}/{job}"
    )


def _format_release_filename(number: int) -> str:
    return f"{number:010d}.json"


class ReleaseStore:
    """Manages the release manifests and data folders under one path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")
        self._releases = StorageFolder(spark, f"{self.path}/releases")
        self._last_seen = 0

    def current(self) -> ReleaseManifest:
        """Return the latest manifest, or an empty one numbered 0 if nothing has been published.

        Once a release has been found, later calls probe for the next number instead of listing the folder again.
        """
        if not self._last_seen and (filenames := self._releases.names()):
            self._last_seen = int(filenames[-1].removesuffix(".json"))
        while self._releases.has(_format_release_filename(self._last_seen + 1)):
            self._last_seen += 1
        if not self._last_seen:
            return ReleaseManifest()
        return ReleaseManifest(
            **json.loads(
                self._releases.read_text(_format_release_filename(self._last_seen))
            )
        )

    def locations(self) -> dict[str, str]:
        """Return the path of each partition or table in the current release."""
        return {
            name: f"{self.path}/{folder}"
            for name, folder in self.current().parts.items()
        }

    def superseded(self) -> list[str]:
        """List the data folders that the current release does not reference, including any running job's staging folder."""
        active_folders = {
            folder.split("/")[1] for folder in self.current().parts.values()
        }
        data_path = f"{self.path}/data"
        return [
            f"{data_path}/{name}"
            for name in StorageFolder(self.spark, data_path).names()
            if name not in active_folders
        ]

    def draft(self) -> str:
        """Return a unique staging path that is not visible to readers until it is committed."""
        return f"{self.path}/data/{uuid4().hex}"

    def release(
        self, base_release: ReleaseManifest, parts: Mapping[str, str], **metadata: Any
    ) -> None:
        """Commit `parts` as the next release. Fails if another run has committed since `base_release` was read."""
        relative_paths = {
            name: path.removeprefix(f"{self.path}/") for name, path in parts.items()
        }
        release = ReleaseManifest(base_release.number + 1, relative_paths, metadata)
        self._releases.create_text(
            _format_release_filename(release.number),
            json.dumps(asdict(release), default=str),
        )


class PublishedTable(ReleaseStore):
    """A versioned Parquet table that can be overwritten in full or by partition."""

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current release, optionally limited to the given partitions."""
        release = self.current()
        if not release.number:
            raise FileNotFoundError(f"nothing is published at {self.path}")
        schema = StructType.fromJson(release.facts["schema"])
        selected_partitions = (
            release.parts.keys()
            if partitions is None
            else release.parts.keys() & set(partitions)
        )
        paths = [
            f"{self.path}/{release.parts[name]}" for name in sorted(selected_partitions)
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def replace(
        self, rows: DataFrame, part_name: Column | None = None, **metadata: Any
    ) -> None:
        """Overwrite the table and its schema, validating the written files against the new schema before committing."""
        base_release = self.current()
        staging_path = self.draft()
        partition_paths = self._write(rows, staging_path, part_name)
        row_count = 0
        if partition_paths:
            written_df = self.spark.read.parquet(*partition_paths.values())
            check_schema(self.path, written_df.schema, rows.schema)
            row_count = written_df.count()
        self.release(
            base_release,
            partition_paths,
            schema=rows.schema.jsonValue(),
            rows=row_count,
            **metadata,
        )

    def put(
        self,
        name: str,
        rows: DataFrame,
        instead_of: Collection[str] = (),
        **metadata: Any,
    ) -> None:
        """Add or overwrite the partition `name`, dropping any partitions listed in `instead_of`."""
        base_release = self._current_like(rows)
        staging_path = self.draft()
        rows.write.parquet(staging_path)
        retained_paths = {
            partition: folder
            for partition, folder in base_release.parts.items()
            if partition not in instead_of
        }
        self.release(
            base_release,
            retained_paths | {name: staging_path},
            schema=rows.schema.jsonValue(),
            **metadata,
        )

    def put_by(self, part_name: Column, rows: DataFrame, **metadata: Any) -> list[str]:
        """Partition `rows` by `part_name` (e.g. month), add or overwrite only those partitions, and return their names."""
        base_release = self._current_like(rows)
        partition_paths = self._write(rows, self.draft(), part_name)
        self.release(
            base_release,
            base_release.parts | partition_paths,
            schema=rows.schema.jsonValue(),
            **metadata,
        )
        return list(partition_paths)

    def _write(
        self, rows: DataFrame, staging_path: str, part_name: Column | None
    ) -> dict[str, str]:
        if part_name is None:
            rows.write.parquet(staging_path)
            return {"all": staging_path}
        rows.withColumn(_PARTITION_COLUMN, part_name).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(staging_path)
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{staging_path}/{name}"
            for name in StorageFolder(self.spark, staging_path).names()
        }

    def _current_like(self, rows: DataFrame) -> ReleaseManifest:
        release = self.current()
        if release.parts:
            check_schema(
                self.path, rows.schema, StructType.fromJson(release.facts["schema"])
            )
        return release


def publish(
    rows: DataFrame, output: str | None, job: str, **metadata: Any
) -> DataFrame:
    """Overwrite a job's output table and return a DataFrame that reads it back."""
    table = PublishedTable(
        rows.sparkSession, resolve_job_folder(rows.sparkSession, output, job)
    )
    table.replace(rows, **metadata)
    return table.read()
