"""Read source tables and validate their schemas before a job uses them."""

from __future__ import annotations

import os
import re
from collections.abc import Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.concurrency import run_concurrently
from millrace.sources.files import StorageFolder
from millrace.sources.schemas import SCHEMAS, SchemaError, check_schema

TableLocation = str | os.PathLike | DataFrame
"""A Parquet path, a path ending in `.orc`, `.json` or `.csv`, `table:<catalog name>`, or any DataFrame."""

TableSource = str | os.PathLike | Mapping[str, TableLocation]
"""A folder containing `<table>.parquet` for each table, or a mapping of table names to locations."""

Tables = Mapping[str, DataFrame]

_CATALOG_PREFIX = "table:"


def read_table(spark: SparkSession, source: TableSource, name: str) -> DataFrame:
    """Read one table. Raises `SchemaError` if it is missing, lacks a required column or has an incompatible column type.

    ERP tables can have hundreds of other columns, which are dropped to avoid name collisions with derived
    columns. Only `export_lines` keeps its extra columns, because its report passes them through.
    """
    location = _resolve_location(source, name)
    try:
        df = read_location(spark, location, SCHEMAS[name])
    except AnalysisException as error:
        raise SchemaError(
            f"{name} cannot be read from {location} ({error.getCondition()})"
        ) from error
    check_schema(name, df.schema, SCHEMAS[name])
    if name == "export_lines":
        return df
    available_cols = {column.lower() for column in df.columns}
    return df.select(
        [column for column in SCHEMAS[name].names if column in available_cols]
    )


def read_tables(
    spark: SparkSession, source: TableSource, *names: str
) -> dict[str, DataFrame]:
    """Read the named tables concurrently, reporting all failures in a single `SchemaError`."""

    def try_read_table(name: str) -> DataFrame | SchemaError:
        try:
            return read_table(spark, source, name)
        except SchemaError as error:
            return error

    results = run_concurrently(spark, [partial(try_read_table, name) for name in names])
    if errors := [str(result) for result in results if isinstance(result, SchemaError)]:
        raise SchemaError("; ".join(errors))
    return dict(zip(names, results, strict=True))


def list_available_tables(
    spark: SparkSession, source: TableSource, *names: str
) -> list[str]:
    """Return the subset of the given optional tables that the source provides."""
    locations = source if isinstance(source, Mapping) else get_table_locations(source)

    def exists(location: TableLocation) -> bool:
        if isinstance(location, DataFrame) or os.fspath(location).startswith(
            _CATALOG_PREFIX
        ):
            return True
        return StorageFolder(spark, os.fspath(location)).exists()

    return [name for name in names if name in locations and exists(locations[name])]


def stream_table(
    spark: SparkSession,
    source: TableSource,
    name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table's Parquet files as a stream, using the declared schema."""
    location = _resolve_location(source, name)
    if isinstance(location, DataFrame) or os.fspath(location).startswith(
        _CATALOG_PREFIX
    ):
        raise ValueError(f"{name} must be a Parquet path to be read as a stream")
    path = os.fspath(location)
    if not StorageFolder(spark, path).exists():
        raise FileNotFoundError(f"{path} does not exist")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a path to a single file, but accepts a glob that matches a file or a folder.
    return reader.parquet(re.sub(r"([^/]+)/*\Z", r"{\1}", path))


def get_table_locations(folder: str | os.PathLike) -> dict[str, TableLocation]:
    """Map each table name to its path in the standard `<folder>/<table>.parquet` layout."""
    return {name: f"{os.fspath(folder).rstrip('/')}/{name}.parquet" for name in SCHEMAS}


def read_location(
    spark: SparkSession, location: TableLocation, json_schema: StructType | None = None
) -> DataFrame:
    """Read a location without schema validation. CSV columns are read as strings, so CSV only suits all-string tables."""
    if isinstance(location, DataFrame):
        return location
    path = os.fspath(location)
    if path.startswith(_CATALOG_PREFIX):
        return spark.read.table(path.removeprefix(_CATALOG_PREFIX))
    match os.path.splitext(path.rstrip("/"))[1]:
        case ".orc":
            return spark.read.orc(path)
        case ".json":
            return spark.read.json(path, schema=json_schema, mode="FAILFAST")
        case ".csv":
            return spark.read.csv(
                path, header=True, multiLine=True, escape='"', mode="FAILFAST"
            )
        case _:
            return spark.read.parquet(path)


def _resolve_location(source: TableSource, name: str) -> TableLocation:
    locations = source if isinstance(source, Mapping) else get_table_locations(source)
    if name not in locations:
        raise SchemaError(f"no location was given for the table {name}")
    return locations[name]
