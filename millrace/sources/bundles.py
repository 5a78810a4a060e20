"""Atomic publishing of multi-table reports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from millrace.concurrency import run_concurrently
from millrace.sources.published import ReleaseStore

BundleFormat = Literal["parquet", "csv"]

# Spreadsheet-compatible CSV: a header row, doubled quotes, and line breaks and whitespace preserved within fields.
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


class TableBundle(ReleaseStore):
    """A set of named tables that is replaced atomically, so readers never see a mix of two runs."""

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        file_format: BundleFormat = "parquet",
        **metadata: Any,
    ) -> None:
        """Write all tables concurrently and commit them as one release once every write has finished."""
        base_release = self.current()
        staging_path = self.draft()
        options = _FORMAT_OPTIONS[file_format]
        table_paths = {name: f"{staging_path}/{name}" for name in tables}
        write_tasks = [
            partial(df.write.save, table_paths[name], file_format, **options)
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, write_tasks)
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        self.release(
            base_release, table_paths, format=file_format, schemas=schemas, **metadata
        )

    def read(self, name: str) -> DataFrame:
        """Read one table from the current release."""
        release = self.current()
        file_format = release.facts["format"]
        schema = StructType.fromJson(release.facts["schemas"][name])
        return self.spark.read.load(
            f"{self.path}/{release.parts[name]}",
            file_format,
            schema,
            **_FORMAT_OPTIONS[file_format],
        )
