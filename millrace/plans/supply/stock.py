"""Current stock reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.operators.joins import attach
from millrace.operators.materials import (
    LEVELS,
    pivot_material_attributes,
    is_active,
    get_modal_levels,
    with_catalog,
    with_hierarchy,
)
from millrace.operators.stock import (
    PLACE_KEY,
    aggregate_bucket_units,
    aggregate_bucket_volumes,
    filter_sellable_stock,
    units_in_buckets,
)
from millrace.operators.units import with_export_volume
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.published import publish
from millrace.sources.tables import TableSource, Tables, read_tables

FAMILY_SOURCE_TABLES = ("mara", "mard", "zrc")
_FAMILY_SORT_COLUMNS = [*LEVELS, "material"]


def stock_buckets(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each material's stock at the factories and at each warehouse, in base units and cubic metres."""
    tables = read_tables(spark, source, "mard", "mara")
    return aggregate_bucket_volumes(tables["mard"], tables["mara"], settings)


def stock_family_report(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish warehouse stock for active materials of type `settings.complement_type`, sorted by hierarchy."""
    tables = read_tables(spark, source, *FAMILY_SOURCE_TABLES)
    published_report = publish(
        family_rows(tables, settings),
        output,
        "stock_family_report",
        run_date=settings.run_date,
    )
    return published_report.orderBy(_FAMILY_SORT_COLUMNS)


def family_rows(tables: Tables, settings: Settings) -> DataFrame:
    """Build the stock family report, sorted by hierarchy level and material."""
    materials = with_catalog(
        tables["mara"].where(col("mtart") == settings.complement_type), settings
    )
    available_units = units_in_buckets(settings.logistics_buckets)
    return (
        with_hierarchy(materials, get_modal_levels(tables["zrc"], materials))
        .join(aggregate_bucket_units(tables["mard"], settings), "material", "left")
        .where(is_active(available_units))
        .select(
            "tipo_material",
            *LEVELS,
            "material",
            "descripcion_material",
            "um_base",
            "stock_pedido",
            "cant_min_pedido_tcdc",
            *(
                units_in_buckets([bucket]).alias(f"un_{bucket.name}")
                for bucket in settings.logistics_buckets
            ),
            available_units.alias("un_disponible_logistica"),
        )
        .orderBy(_FAMILY_SORT_COLUMNS)
    )


def stock_by_location_report(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish sellable stock per material and location, with its class, family and volume."""
    tables = read_tables(spark, source, "mard", "mara", "masters")
    mara = tables["mara"]
    materials = (
        with_export_volume(with_catalog(mara, settings))
        .select("material", "stock_pedido", "m3_por_unidad")
        .join(pivot_material_attributes(mara, tables["masters"], settings), "material")
    )
    report = attach(
        filter_sellable_stock(tables["mard"], settings), materials, material="matnr"
    ).select(
        *PLACE_KEY,
        "clase",
        "familia",
        "subfamilia",
        "stock_pedido",
        "stock",
        (col("stock") * col("m3_por_unidad")).alias("m3"),
    )
    return publish(
        report, output, "stock_by_location_report", run_date=settings.run_date
    )
