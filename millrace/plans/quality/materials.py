"""Completeness and consistency audits for material hierarchy and volume data."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    upper,
)

from millrace.functions.choices import case_when
from millrace.functions.exact import Fraction
from millrace.functions.numbers import or_zero, ratio, total
from millrace.functions.text import clean_text, material_key
from millrace.operators.dependencies import profile_functional_dependencies
from millrace.operators.joins import attach
from millrace.operators.materials import (
    LEVELS,
    pivot_material_attributes,
    count_hierarchy_combinations,
    get_modal_levels,
    with_hierarchy,
)
from millrace.operators.stock import aggregate_bucket_units, units_in_buckets
from millrace.operators.units import domestic_unit_volume, with_export_volume
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.tables import TableSource, read_table, read_tables

# Maps each level of the hierarchy report to the material attribute that should match it.
_LEVEL_TO_ATTRIBUTE = {2: "familia", 3: "subfamilia", 4: "marca"}


def hierarchy_quality_profile(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile the hierarchy report's coverage, duplicates and conflicts by material type."""
    tables = read_tables(spark, source, "mara", "zrc", "mard")
    hierarchy_path = struct("nivel_2", "nivel_3")
    hierarchy_stats = (
        count_hierarchy_combinations(tables["zrc"])
        .groupBy("matnr_norm")
        .agg(
            F.sum("filas").alias("filas"),
            (F.min(hierarchy_path) != F.max(hierarchy_path)).alias("conflict"),
        )
    )
    is_in_hierarchy = isnotnull("filas")
    has_stock = units_in_buckets(settings.logistics_buckets) > 0
    return (
        attach(tables["mara"], hierarchy_stats, matnr_norm=material_key("matnr"))
        .transform(
            attach, aggregate_bucket_units(tables["mard"], settings), material="matnr"
        )
        .groupBy(col("mtart").alias("tipo_material"))
        .agg(
            count("*").alias("materiales"),
            count_if(col("matnr").startswith("0")).alias("con_ceros"),
            count_if(is_in_hierarchy).alias("en_zrc"),
            total("filas", "long").alias("filas_zrc"),
            count_if("conflict").alias("en_conflicto"),
            count_if(has_stock).alias("con_stock"),
            count_if(has_stock & is_in_hierarchy).alias("con_stock_en_zrc"),
        )
    )


def hierarchy_source_agreement(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return mismatches between the hierarchy report and the attribute store, per material and level."""
    tables = read_tables(spark, source, "mara", "zrc", "masters")
    materials = pivot_material_attributes(tables["mara"], tables["masters"], settings)
    level_comparisons = (
        struct(
            lit(level).cast("long").alias("nivel"),
            col(f"nivel_{level}").alias("valor_zrc"),
            clean_text(attribute).alias("valor_atributo"),
        )
        for level, attribute in _LEVEL_TO_ATTRIBUTE.items()
    )
    mismatch_type = case_when(
        (isnull("valor_atributo"), "SOLO_ZRC"),
        (isnull("valor_zrc"), "SOLO_ATRIBUTO"),
        otherwise="DIFIERE",
    )
    return (
        with_hierarchy(materials, get_modal_levels(tables["zrc"]))
        .select("material", inline(array(*level_comparisons)))
        .where(~upper("valor_zrc").eqNullSafe(upper("valor_atributo")))
        .withColumn("resultado", mismatch_type)
    )


def hierarchy_dependency_audit(
    spark: SparkSession, source: TableSource, tolerance: Decimal = Decimal("0.05")
) -> DataFrame:
    """Profile functional dependencies between hierarchy levels, to show which levels suffice as grouping keys.

    In a strict tree, each level determines its ancestors. `excepciones` is the minimum number of materials to
    reclassify for `determinantes` to determine `dependiente`. A dependency holds (`se_cumple`) if their share is
    at most `tolerance`, and is minimal (`es_minima`) if no proper subset of its determinants is sufficient.
    """
    return profile_functional_dependencies(
        get_modal_levels(read_table(spark, source, "zrc")), LEVELS, tolerance
    ).select(
        array_join("determinants", ", ").alias("determinantes"),
        col("dependent").alias("dependiente"),
        col("n_rows").alias("materiales"),
        col("n_violations").alias("excepciones"),
        col("holds").alias("se_cumple"),
        col("is_minimal").alias("es_minima"),
    )


def volume_method_audit(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    max_ratio: int = 2,
) -> DataFrame:
    """Find materials whose domestic and export unit volumes differ by a factor above `max_ratio`, with order line counts."""
    tables = read_tables(spark, source, "mara", "vbap")
    domestic_volume = domestic_unit_volume(settings)
    export_volume = Fraction.stored_in("m3_por_unidad_exacto")
    # Cross-multiply to a common positive denominator so the comparison is exact.
    domestic_scaled = domestic_volume.num * F.abs(export_volume.den)
    export_scaled = F.abs(export_volume.num) * domestic_volume.den
    exceeds_max_ratio = (domestic_scaled > export_scaled * max_ratio) | (
        domestic_scaled * max_ratio < export_scaled
    )
    line_counts = tables["vbap"].groupBy("matnr").agg(count("*").alias("lineas"))
    return (
        with_export_volume(tables["mara"])
        .where((col("m3_por_unidad") > 0) & exceeds_max_ratio)
        .join(line_counts, "matnr", "left")
        .select(
            col("matnr").alias("material"),
            "voleh",
            domestic_volume.nearest_double().alias("m3_nacional"),
            col("m3_por_unidad").alias("m3_exportacion"),
            "metodo_conversion_m3",
            ratio(domestic_scaled, export_scaled).alias("razon"),
            or_zero("lineas").alias("lineas"),
        )
    )
