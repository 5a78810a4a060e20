"""Production scheduling for open export demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    sort_array,
    struct,
)

from millrace.functions.exact import Fraction
from millrace.functions.numbers import QUANTITY_TYPE, clamp, total
from millrace.operators.exports import IN_PRODUCTION, RECEIVED, is_in_stage
from millrace.operators.joins import attach
from millrace.operators.scheduling import (
    split_across_production_lines,
    with_schedule_offsets,
    get_active_production_lines,
)
from millrace.operators.stock import aggregate_bucket_units, units_in_buckets
from millrace.operators.units import with_export_volume
from millrace.plans.exports.tracker import build_lines_with_stage
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.published import PublishedTable, resolve_job_folder
from millrace.sources.scratch import materialize
from millrace.sources.tables import TableSource, Tables, read_tables

_DEMAND_KEY = ["material", "fecha_comprometida"]
_SEGMENT_COLUMNS = ["linea", "m3", "inicio", "fin"]


def production_line_plan(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Schedule production lines to cover open export demand with minimal delay.

    Returns one row per material and commitment date. Warehouse stock is allocated to the earliest dates first, and
    the net demand (`neto_m3`) is split across lines in `tramos`, with times in days from the start of the run date.
    `atraso_dias` is how many days late all the material type's work due by that date finishes. Demand that no
    line can produce is flagged `sin_linea`, for purchasing.

    Also publishes each line's schedule, with one row per segment.
    """
    tables = read_tables(
        spark, source, "export_lines", "vbap", "mara", "mard", "production_lines"
    )
    production_lines = get_active_production_lines(tables["production_lines"])
    demand = materialize(
        with_schedule_offsets(
            materialize(_compute_production_demand(tables, settings)),
            production_lines,
            settings,
        )
    )

    schedule_table = PublishedTable(
        spark, resolve_job_folder(spark, output, "production_line_plan")
    )
    segments = (
        split_across_production_lines(demand, production_lines)
        .select(*_DEMAND_KEY, *_SEGMENT_COLUMNS)
        .hint("rebalance", "linea")
    )
    schedule_table.replace(segments, part_name=col("linea"), run_date=settings.run_date)
    segments_by_demand = (
        schedule_table.read()
        .groupBy(*_DEMAND_KEY)
        .agg(sort_array(collect_list(struct(*_SEGMENT_COLUMNS))).alias("tramos"))
    )
    return demand.join(segments_by_demand, _DEMAND_KEY, "left").select(
        *_DEMAND_KEY,
        "demanda_m3",
        "neto_m3",
        "sin_linea",
        "atraso_dias",
        coalesce("tramos", array()).alias("tramos"),
    )


def _compute_production_demand(tables: Tables, settings: Settings) -> DataFrame:
    """Return the export volume still to produce per material and date, gross and net of stock, with its `mtart`."""
    demand = (
        build_lines_with_stage(tables, settings)
        .where(is_in_stage(RECEIVED, IN_PRODUCTION) & (col("producir_m3") > 0))
        .groupBy(col("vbap.matnr").alias("material"), "fecha_comprometida")
        .agg(total("producir_m3").alias("demanda_m3"))
    )
    stock_units = greatest(units_in_buckets(settings.logistics_buckets), lit(0))
    stock_volume = Fraction.of(stock_units) * Fraction.stored_in("m3_por_unidad_exacto")
    materials = (
        with_export_volume(tables["mara"])
        .transform(
            attach, aggregate_bucket_units(tables["mard"], settings), material="matnr"
        )
        .select("matnr", "mtart", stock_volume.rounded().alias("stock"))
    )
    cumulative_demand = F.sum("demanda_m3").over(
        Window.partitionBy("material").orderBy("fecha_comprometida")
    )
    net_demand = clamp(
        cumulative_demand - greatest("stock", lit(0)), 0, col("demanda_m3")
    )
    return (
        attach(demand, materials, matnr="material")
        .withColumn("neto_m3", net_demand.cast(QUANTITY_TYPE))
        .drop("stock")
    )
