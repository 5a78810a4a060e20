"""Convert a flat ERP replica into the nested tables that downstream jobs read."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import ArrayType

from millrace.functions.lists import size_or_zero
from millrace.functions.numbers import total
from millrace.operators.joins import union_by_name
from millrace.sources.bundles import TableBundle
from millrace.sources.files import StorageFolder
from millrace.sources.flat import FLAT_TABLES, nest_tables
from millrace.sources.published import resolve_job_folder
from millrace.sources.schemas import BATCH_TABLES
from millrace.sources.tables import TableSource, read_location


def assemble_replica(
    spark: SparkSession, source: TableSource, output: str | None = None
) -> DataFrame:
    """Nest a flat replica's child tables into their parents and publish the result for downstream jobs.

    `source` holds the flat tables under their ERP names. Returns, for each array column, the flat table's row count
    and the number of rows matched to a parent; the rest are orphan rows that would not appear in any report.
    """
    if not isinstance(source, Mapping):
        folder = os.fspath(source).rstrip("/")
        file_names = StorageFolder(spark, folder).names()
        source = {
            name: f"{folder}/{name}.parquet"
            for name in FLAT_TABLES
            if f"{name}.parquet" in file_names
        }
    flat_tables = {
        name: read_location(spark, source[name])
        for name in FLAT_TABLES
        if name in source
    }
    nested_tables = nest_tables(spark, flat_tables)
    bundle = TableBundle(spark, resolve_job_folder(spark, output, "replica"))
    bundle.replace(nested_tables)

    counts = []
    for name in nested_tables:
        table = bundle.read(name)
        array_cols = [
            field.name
            for field in table.schema
            if isinstance(field.dataType, ArrayType)
        ]
        for child in (child for child in array_cols if child not in BATCH_TABLES):
            labels = lit(name).alias("tabla"), lit(child).alias("lista")
            counts.append(
                table.agg(
                    *labels,
                    F.sum(size_or_zero(child)).alias("anidadas"),
                    lit(None).alias("filas"),
                )
            )
            if child in flat_tables:
                counts.append(
                    flat_tables[child].agg(*labels, count("*").alias("filas"))
                )
    return (
        union_by_name(counts)
        .groupBy("tabla", "lista")
        .agg(F.sum("filas").alias("filas"), total("anidadas", "long").alias("anidadas"))
    )
