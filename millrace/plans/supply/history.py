"""Stock history reconstructed from current stock and stock movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    sequence,
)

from millrace.functions.dates import day, month_start
from millrace.functions.numbers import total
from millrace.operators.joins import attach, semi_join, union_by_name
from millrace.operators.movements import (
    merge_stockout_intervals,
    build_stock_deltas,
    build_stock_intervals,
)
from millrace.operators.stock import PLACE_KEY, is_in_buckets
from millrace.operators.units import with_export_volume
from millrace.plans.domestic import DomesticSales
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.published import PublishedTable, resolve_job_folder, publish
from millrace.sources.scratch import materialize
from millrace.sources.tables import TableSource, Tables, read_table, read_tables

# At this sketch size, each material's count is accurate to within 0.03% of the plant's total movements.
_SKETCH_MAX_ITEMS = 10_000
_SKETCH_ERROR_MARGIN = 0.001

_ROWS_PER_WRITER = 50_000_000


def materials_of_interest(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish the materials that were ever ordered domestically. Stock history is kept only for these."""
    tables = read_tables(spark, source, "vbak", "vbap")
    return publish(
        _get_ordered_materials(tables, settings), output, "materials_of_interest"
    )


def daily_stock_backfill(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish each ordered material's closing stock per plant and location, for every day of the period.

    Other materials are filtered out before movements are aggregated. Intervals are exploded into days last, so
    the daily rows are never shuffled. The table is partitioned by month.
    """
    tables = read_tables(spark, source, "mard", "mseg", "vbak", "vbap", "mara")
    # Materialize so Spark knows the list's size and, if it is small, can filter movements during the scan.
    ordered_materials = materialize(_get_ordered_materials(tables, settings))
    mard, mseg = (
        semi_join(tables[name], ordered_materials, "matnr") for name in ("mard", "mseg")
    )
    daily_deltas = (
        build_stock_deltas(mard, mseg, PLACE_KEY, settings)
        .groupBy(*PLACE_KEY, "hasta")
        .agg(F.sum("cantidad").alias("cantidad"))
        .transform(
            attach,
            with_export_volume(tables["mara"]).select("matnr", "m3_por_unidad"),
            "matnr",
        )
    )
    # Size partitions by the exploded daily output; Spark would size them by the much smaller interval input.
    num_days = (settings.run_date - settings.first_day).days + 1
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        tables["mard"].count() * num_days // _ROWS_PER_WRITER,
    )
    daily_stock = (
        build_stock_intervals(
            daily_deltas.repartition(num_partitions, *PLACE_KEY),
            [*PLACE_KEY, "m3_por_unidad"],
            settings,
        )
        .withColumn("stock_m3", col("stock") * col("m3_por_unidad"))
        .select(
            *PLACE_KEY,
            explode(sequence("desde", "hasta")).alias("fecha"),
            "stock",
            "stock_m3",
        )
    )
    table = PublishedTable(
        spark, resolve_job_folder(spark, output, "daily_stock_backfill")
    )
    table.replace(
        daily_stock,
        month_start("fecha"),
        first_day=settings.first_day,
        run_date=settings.run_date,
    )
    return table.read()


def stockout_spells(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each ordered material's warehouse stockout intervals, with the number of lines ordered during each."""
    tables = read_tables(spark, source, "mard", "mseg", "vbak", "vbap")
    mard = tables["mard"]
    mseg = tables["mseg"]
    in_warehouse = is_in_buckets(settings.logistics_buckets)
    stock_deltas = build_stock_deltas(
        mard.where(in_warehouse), mseg.where(in_warehouse), ["matnr"], settings
    )
    order_lines = (
        DomesticSales.of(tables, settings)
        .lines()
        .select(
            col("material").alias("matnr"),
            col("fecha_creacion").alias("hasta"),
            lit(1).alias("lineas"),
        )
    )
    # Factory-only materials count as out of stock for the whole period; materials with no location have no history.
    materials_with_location = union_by_name(
        [mard.select("matnr"), mseg.select("matnr")]
    ).distinct()
    materials = materials_with_location.join(
        _get_ordered_materials(tables, settings), "matnr"
    )
    daily_totals = (
        union_by_name(
            [
                stock_deltas,
                order_lines,
                materials.withColumn("hasta", day(settings.run_date)),
            ]
        )
        .groupBy("matnr", "hasta")
        .agg(F.sum("cantidad").alias("cantidad"), F.sum("lineas").alias("lineas"))
    )
    intervals = build_stock_intervals(daily_totals, ["matnr"], settings)
    return semi_join(
        merge_stockout_intervals(
            intervals, ["matnr"], total("lineas", "long").alias("lineas_pedidas")
        ),
        materials,
        "matnr",
    )


def approx_busiest_materials(
    spark: SparkSession, source: TableSource, least_share: float = 0.01
) -> DataFrame:
    """Return the materials that account for at least `least_share` of a plant's movements, with approximate counts.

    Each task shuffles one fixed-size sketch per plant, regardless of material cardinality. Materials slightly
    below the threshold may be included, so that estimation error causes no false negatives.
    """
    if least_share <= 2 * _SKETCH_ERROR_MARGIN:
        raise ValueError(
            f"least_share must exceed {2 * _SKETCH_ERROR_MARGIN}, the resolution of the sketch"
        )
    cutoff = least_share - _SKETCH_ERROR_MARGIN
    top_materials = call_function(
        "approx_top_k", col("matnr"), lit(int(2 / cutoff)), lit(_SKETCH_MAX_ITEMS)
    )
    return (
        read_table(spark, source, "mseg")
        .where(isnotnull("matnr"))
        .groupBy("werks")
        .agg(top_materials.alias("busiest"), count("*").alias("filas_planta"))
        .select(
            "werks", inline("busiest").alias("matnr", "movimientos"), "filas_planta"
        )
        .where(col("movimientos") >= cutoff * col("filas_planta"))
    )


def _get_ordered_materials(tables: Tables, settings: Settings) -> DataFrame:
    orders = tables["vbak"].where(col("auart") == settings.order_type)
    return (
        semi_join(tables["vbap"], orders, "vbeln")
        .where(isnotnull("matnr"))
        .select("matnr")
        .distinct()
    )
