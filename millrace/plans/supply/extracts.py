"""Incremental upserts of overlapping extracts into a single stock movements table."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, count_if, lit

from millrace.functions.dates import month_start
from millrace.functions.numbers import total
from millrace.operators.movements import MOVEMENT_KEY, is_backdated, signed_quantity
from millrace.sources.published import PublishedTable, resolve_job_folder
from millrace.sources.schemas import SCHEMAS, check_schema

_SCHEMA = SCHEMAS["mseg"]
_log = logging.getLogger(__name__)


def merge_movement_extracts(
    spark: SparkSession,
    extracts: Sequence[str] | Mapping[str, DataFrame],
    output: str | None = None,
) -> DataFrame:
    """Upsert stock movement extracts, given oldest first, into the stored table and return a summary.

    Extracts are Parquet paths, read with the declared schema, or named DataFrames. They are numbered in load
    order, and `carga` records the last extract that contained each row. Previously loaded extracts are skipped,
    so a restart cannot restore stale rows; if none is new, the latest is reprocessed to pick up any corrections.
    The summary has the row count, backdated entry count and net quantity per posting month, plant and load.
    """
    if isinstance(extracts, str):
        raise TypeError("extracts must be a list of locations, not one location")
    table = PublishedTable(spark, resolve_job_folder(spark, output, "movements"))
    load_history = table.current().facts.get("extracts", [])
    pending = [name for name in dict.fromkeys(extracts) if name not in load_history]
    if not pending and load_history and load_history[-1] in extracts:
        pending = [load_history.pop()]
    _log.info(
        "merging %d of the %d extracts given; the others are done",
        len(pending),
        len(extracts),
    )
    for name in pending:
        load_history.append(name)
        _merge(
            table,
            (
                extracts[name]
                if isinstance(extracts, Mapping)
                else read_extract(spark, name)
            ),
            load_history,
        )
    return (
        table.read()
        .groupBy(month_start("budat").alias("mes"), "werks", "carga")
        .agg(
            count("*").alias("filas"),
            count_if(is_backdated()).alias("tardias"),
            total(signed_quantity()).alias("neto"),
        )
    )


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract's Parquet files with the declared schema, so types are consistent across extracts."""
    return spark.read.schema(_SCHEMA).parquet(path)


def _merge(table: PublishedTable, extract: DataFrame, load_history: list[str]) -> None:
    """Upsert an extract's movements, rewriting only the affected month partitions.

    The ERP never changes a movement's posting date, so any existing version must be in one of those partitions.
    The partitions are committed atomically.
    """
    check_schema("mseg", extract.schema, _SCHEMA)
    month_partition = coalesce(month_start("budat").cast("string"), lit("undated"))
    movements = (
        extract.select(_SCHEMA.names)
        .distinct()
        .withColumn("carga", lit(len(load_history)).cast("long"))
    )
    if table.current().parts:
        affected_partitions = [
            name for (name,) in extract.select(month_partition).distinct().collect()
        ]
        unchanged_movements = table.read(affected_partitions).join(
            extract.select(MOVEMENT_KEY).distinct(), MOVEMENT_KEY, "left_anti"
        )
        movements = unchanged_movements.unionByName(movements)
    table.put_by(month_partition, movements, extracts=load_history)
