"""Jobs that load customs declarations and validate their reported volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull

from millrace.functions.numbers import total
from millrace.operators.customs import (
    WidthParser,
    get_malformed_rows,
    geometric_volume_aggregates,
    parse_valid_rows,
    reconcile_volumes,
    with_geometric_volume,
    with_size,
)
from millrace.operators.running import exact_median
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.published import PublishedTable, resolve_job_folder
from millrace.sources.tables import TableSource, read_table

_TYPED_COLUMNS = """
    numero_de_aceptacion calmonth periodo anio rut rut_original importador marca variedad pais_destino
    tipo_familia tipo_subfamilia partida_arancelaria descripcion cantidad unidad_de_medida
    peso_neto volumen_m3 us_fob via_de_transporte aduana
""".split()


def customs_typed_load(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Load raw declarations into the typed monthly table and return the loaded rows.

    Only the month partitions present in the source are overwritten. Rows without a valid month are appended
    to the quarantine table, unless an earlier load with overlapping months already quarantined them.
    """
    raw = read_table(spark, source, "customs")
    folder = resolve_job_folder(spark, output, "customs_typed_load")
    table, quarantine = (
        PublishedTable(spark, f"{folder}/{name}")
        for name in ("declarations", "quarantine")
    )
    # Rebalancing avoids small files while still letting Spark split a month that is too large for one task.
    months = table.put_by(
        col("calmonth"),
        parse_valid_rows(raw).select(_TYPED_COLUMNS).hint("rebalance", "calmonth"),
    )
    _quarantine_rows(quarantine, get_malformed_rows(raw), months, settings)
    return table.read(months)


def customs_geometric_volume(spark: SparkSession, source: TableSource) -> DataFrame:
    """Parse thickness and width from each description and compute the volume of goods declared in linear feet."""
    return with_geometric_volume(_read_rows_with_size(spark, source)).select(
        "numero_de_aceptacion",
        "calmonth",
        "descripcion",
        "cantidad",
        "espesor_mm",
        "ancho_pulgadas",
        "es_pie_lineal",
        "m3_geometrico",
    )


def customs_volume_reconciliation(
    spark: SparkSession, source: TableSource
) -> DataFrame:
    """Compare geometric and reported volume per year, and compute the density implied by the geometric volume."""
    linear_feet_rows = with_geometric_volume(
        _read_rows_with_size(spark, source).where("es_pie_lineal")
    )
    return reconcile_volumes(
        linear_feet_rows.groupBy("anio").agg(*geometric_volume_aggregates())
    )


def customs_width_reading_drift(spark: SparkSession, source: TableSource) -> DataFrame:
    """Report, per year, how many widths the legacy inch-fraction parser gets wrong and the impact on volume."""
    df = with_geometric_volume(_read_rows_with_size(spark, source))
    df = with_geometric_volume(
        df, WidthParser.LEGACY, width="ancho_anterior", volume="m3_anterior"
    )
    # Rows without a size do not affect any aggregate. Filtering them out first would parse each description twice.
    return (
        df.groupBy("anio")
        .agg(
            count("espesor_mm").alias("filas"),
            count_if(~col("ancho_pulgadas").eqNullSafe(col("ancho_anterior"))).alias(
                "filas_distintas"
            ),
            total("m3_anterior", "double").alias("m3_anterior"),
            total("m3_geometrico", "double").alias("m3_corregido"),
        )
        .where(col("filas") > 0)
    )


def customs_implied_density(spark: SparkSession, source: TableSource) -> DataFrame:
    """Summarise weight over reported volume by family and thickness. A narrow range indicates a fixed density."""
    weight = col("peso_neto")
    volume = col("volumen_m3")
    densities = (
        _read_rows_with_size(spark, source)
        .where(isnotnull("tipo_familia") & (weight > 0) & (volume > 0))
        .withColumn("densidad", weight / volume)
    )
    return exact_median(
        densities, "densidad", ["tipo_familia", "espesor_mm"]
    ).withColumnsRenamed(
        {
            "count": "filas",
            "min": "densidad_min",
            "median": "densidad_mediana",
            "max": "densidad_max",
        }
    )


def _quarantine_rows(
    quarantine: PublishedTable,
    malformed: DataFrame,
    months: list[str],
    settings: Settings,
) -> None:
    """Append a load's malformed rows as a new partition and record its months in the release metadata."""
    release = quarantine.current()
    months_by_partition = release.facts.get("months", {})
    if overlapping := [
        partition
        for partition, loaded in months_by_partition.items()
        if loaded == months or set(loaded) & set(months)
    ]:
        malformed = malformed.exceptAll(quarantine.read(overlapping))
    partition = f"load-{release.number + 1}"
    quarantine.put(
        partition,
        malformed,
        months=months_by_partition | {partition: months},
        run_date=settings.run_date,
    )


def _read_rows_with_size(spark: SparkSession, source: TableSource) -> DataFrame:
    return with_size(parse_valid_rows(read_table(spark, source, "customs")))
