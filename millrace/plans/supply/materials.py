"""Material master data reports, with one row per material."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.exact import Fraction
from millrace.operators.materials import (
    pivot_material_attributes,
    get_modal_levels,
    with_catalog,
)
from millrace.operators.units import (
    VOLUME_SOURCES,
    pack_size,
    build_unit_conversions,
    with_export_volume,
)
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.tables import TableSource, read_table, read_tables


def material_catalog(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each material's name, stock policy, ABC class, minimum order, pack size and production horizon."""
    return with_catalog(read_table(spark, source, "mara"), settings).select(
        "material",
        "tipo_material",
        "descripcion_material",
        "stock_pedido",
        "tipo_fillrate",
        "cant_min_pedido_tcdc",
        pack_size().alias("unidades_por_paquete"),
        "horizonte_dias",
    )


def modal_hierarchy(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each material's most frequent classification in the hierarchy report."""
    return get_modal_levels(read_table(spark, source, "zrc"))


def material_attribute_levels(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each material's family, subfamily, brand and level 6 from the attribute store."""
    tables = read_tables(spark, source, "mara", "masters")
    return pivot_material_attributes(tables["mara"], tables["masters"], settings)


def material_dimensions(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each material's volume (m3) and gross and net weight (kg) per base unit, using the domestic rules."""
    measures = ("m3_unidad", "kg_bruto_unidad", "kg_neto_unidad")
    return build_unit_conversions(read_table(spark, source, "mara"), settings).select(
        "material",
        *(Fraction.stored_in(name).nearest_double().alias(name) for name in measures),
    )


def material_volume_factors(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each material's volume (m3) per base unit using the export rules, with each source's candidate value."""
    return with_export_volume(read_table(spark, source, "mara")).select(
        col("matnr").alias("material"),
        *VOLUME_SOURCES.values(),
        "m3_por_unidad",
        "metodo_conversion_m3",
    )
