"""Product hierarchy for all materials, including those missing from the hierarchy report."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from millrace.functions.choices import case_when
from millrace.functions.text import clean_text, word_set
from millrace.operators.joins import attach
from millrace.operators.materials import (
    pivot_material_attributes,
    get_modal_levels,
    with_catalog,
    with_hierarchy,
)
from millrace.operators.similarity import find_best_matches
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.published import publish
from millrace.sources.scratch import materialize
from millrace.sources.tables import TableSource, Tables, read_tables

# Fallback attribute for each level of the hierarchy report.
_FALLBACK_LEVEL_COLUMNS = {
    "nivel_2": "familia",
    "nivel_3": "subfamilia",
    "nivel_4": "marca",
}


def material_hierarchy_completion(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    least_similarity: Decimal = Decimal("0.5"),
) -> DataFrame:
    """Publish each material's family, subfamily and brand from the report, its attributes or name matching.

    All three levels come from the first source that has a family, recorded in `fuente`. Name matching takes the
    most frequent combination among the nearest neighbours (`vecinos`): all materials in the report tied for the
    highest name token similarity (`similitud`), provided it is at least `least_similarity`.
    """
    materials = materialize(
        _get_recorded_levels(
            read_tables(spark, source, "mara", "zrc", "masters"), settings
        )
    )
    unclassified = materials.where(isnull("fuente")).select("material", "tokens")
    inferred_levels = _infer_levels_by_name(
        unclassified, materials.where(col("fuente") == "ZRC"), least_similarity
    )
    imputed_materials = attach(
        unclassified, inferred_levels, probe="tokens"
    ).withColumn(
        "fuente", case_when((isnull("vecinos"), "SIN_CLASIFICAR"), otherwise="NOMBRE")
    )
    all_materials = imputed_materials.unionByName(
        materials.where(isnotnull("fuente")), allowMissingColumns=True
    )
    hierarchy = all_materials.select(
        "material", "levels.*", "fuente", "similitud", "vecinos"
    )
    return publish(hierarchy, output, "material_hierarchy_completion")


def _get_recorded_levels(tables: Tables, settings: Settings) -> DataFrame:
    """Return each material's name `tokens`, with `levels` and `fuente` from the report or its attributes."""
    catalog = with_catalog(tables["mara"], settings)
    attributes = pivot_material_attributes(
        catalog, tables["masters"], settings, "descripcion_material"
    )
    fallback_levels = struct(
        *(
            clean_text(attribute).alias(level)
            for level, attribute in _FALLBACK_LEVEL_COLUMNS.items()
        )
    )
    is_in_report = isnotnull("nivel_2")
    return with_hierarchy(attributes, get_modal_levels(tables["zrc"])).select(
        "material",
        word_set("descripcion_material").alias("tokens"),
        when(is_in_report, struct(*_FALLBACK_LEVEL_COLUMNS))
        .otherwise(fallback_levels)
        .alias("levels"),
        when(is_in_report, "ZRC")
        .when(fallback_levels["nivel_2"].isNotNull(), "ATRIBUTO")
        .alias("fuente"),
    )


def _infer_levels_by_name(
    unclassified: DataFrame, classified: DataFrame, least_similarity: Decimal
) -> DataFrame:
    """Return the most frequent `levels` among each name's (`probe`) nearest neighbours, taking the lowest on a tie."""
    level_counts = classified.groupBy("tokens", "levels").count()
    return (
        attach(
            find_best_matches(unclassified, classified, least_similarity),
            level_counts,
            tokens="match",
            how="inner",
        )
        .groupBy("probe", "similarity", "levels")
        .agg(F.sum("count").alias("votes"))
        .groupBy("probe", col("similarity").alias("similitud"))
        .agg(
            F.min(struct(-col("votes"), "levels"))["levels"].alias("levels"),
            F.sum("votes").alias("vecinos"),
        )
    )
