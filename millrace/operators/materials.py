"""Material master data and the two sources of the product hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    inline_outer,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from millrace.functions.choices import decode
from millrace.functions.lists import lookup_first, filter_entries
from millrace.functions.text import clean_text, material_key, trim_whitespace
from millrace.operators.joins import attach, semi_join
from millrace.operators.masters import select_master_table
from millrace.settings import Settings

# Stock policy codes and their production lead times in days.
TO_ORDER, TO_STOCK, OBSOLETE = "P", "S", "D"
_HORIZON_DAYS = {TO_ORDER: 20, TO_STOCK: 0, OBSOLETE: 0}

_REPORT_LEVELS = {"n2": "nivel_2", "n3": "nivel_3", "n4": "nivel_4", "n5": "nivel_5"}
LEVELS = list(_REPORT_LEVELS.values())

# The classification attributes that hold the hierarchy, and the class type for materials.
ATTRIBUTES = {
    "familia": "RG_FAMILIA",
    "subfamilia": "RG_SUBFAMILIA",
    "marca": "RG_MARCA",
    "nivel_6_nivelrg": "RG_NIVELRG",
}
_MATERIAL_CLASS = "001"


def stock_policy(settings: Settings) -> Column:
    """Return the material's stock policy code, which one plant maintains for the whole company."""
    return lookup_first("marc", "preno", werks=settings.policy_plant)


def with_catalog(mara: DataFrame, settings: Settings) -> DataFrame:
    """Add each material's description, stock policy, ABC class, minimum order quantity and production lead time."""
    sales_data = filter_entries(
        "mvke", vkorg=settings.sales_organisation, vtweg=settings.minimum_order_channel
    )
    policy = stock_policy(settings)
    return mara.withColumns(
        {
            "material": col("matnr"),
            "tipo_material": col("mtart"),
            "um_base": col("meins"),
            "descripcion_material": lookup_first(
                "makt", "maktx", spras=settings.language
            ),
            "stock_pedido": policy,
            "tipo_fillrate": lookup_first("marc", "maabc", werks=settings.policy_plant),
            "cant_min_pedido_tcdc": array_max(sales_data["aumng"]),
            # Default a missing policy to make-to-order, which has the longer lead time.
            "horizonte_dias": decode(
                coalesce(trim_whitespace(policy), lit(TO_ORDER)), _HORIZON_DAYS
            ).cast("long"),
        }
    )


def is_active(stock: Column) -> Column:
    """Check if a material belongs in the stock report: it has an active policy, or is in stock and not obsolete."""
    policy = trim_whitespace("stock_pedido")
    return policy.isin(TO_ORDER, TO_STOCK) | (
        ~policy.eqNullSafe(OBSOLETE) & (stock > 0)
    )


def count_hierarchy_combinations(zrc: DataFrame) -> DataFrame:
    """Count hierarchy report rows per material and combination of levels.

    Rows are pre-aggregated before text cleaning because each has dozens of duplicates.
    """
    cleaned_levels = (
        clean_text(field).alias(level) for field, level in _REPORT_LEVELS.items()
    )
    return (
        zrc.where(isnotnull("matnr"))
        .groupBy("matnr", *_REPORT_LEVELS)
        .count()
        .groupBy(material_key("matnr").alias("matnr_norm"), *cleaned_levels)
        .agg(F.sum("count").alias("filas"))
    )


def get_modal_levels(zrc: DataFrame, materials: DataFrame | None = None) -> DataFrame:
    """Return each material's most frequent combination of levels, optionally restricted to `materials`.

    Ties go to the combination that sorts first. The mode is taken over whole combinations, because a per-level
    mode could produce a combination that appears in no row.
    """
    counts = count_hierarchy_combinations(zrc)
    if materials is not None:
        counts = semi_join(
            counts,
            materials.select(material_key("material").alias("matnr_norm")),
            "matnr_norm",
        )
    mode = F.min(struct(-col("filas"), *LEVELS, "filas"))
    return counts.groupBy("matnr_norm").agg(
        *(mode[level].alias(level) for level in LEVELS),
        F.sum("filas").alias("filas"),
        mode["filas"].alias("filas_modal"),
    )


def with_hierarchy(df: DataFrame, levels: DataFrame) -> DataFrame:
    """Join the levels from `get_modal_levels` on `material`, ignoring differences in material number padding."""
    return attach(
        df, levels.select("matnr_norm", *LEVELS), matnr_norm=material_key("material")
    )


def pivot_material_attributes(
    mara: DataFrame, masters: DataFrame, settings: Settings, *extra_cols: str
) -> DataFrame:
    """Pivot `ATTRIBUTES` to one row per material, taking each attribute's maximum code, translated if possible.

    `extra_cols` lists additional columns of `mara` to keep.
    """
    definitions = select_master_table(
        masters, "cabn", attribute="name1", textos="textos"
    ).where(col("attribute").isin(*ATTRIBUTES.values()))
    translations = (
        definitions.select(
            "attribute", "codigo", posexplode("textos").alias("position", "entry")
        )
        .where(col("entry.spras") == settings.language)
        .groupBy("attribute", "entry.atwrt")
        .agg(F.min(struct("codigo", "position", "entry.texto"))["texto"].alias("texto"))
    )
    entries = inline_outer(filter_entries("ausp", klart=_MATERIAL_CLASS))
    values = mara.select(col("matnr").alias("material"), *extra_cols, entries)
    values = attach(values, definitions.drop("textos"), codigo="atinn")
    values = attach(values, translations, "attribute", "atwrt")
    code_and_label = struct("atwrt", coalesce("texto", "atwrt").alias("shown"))
    return values.groupBy("material", *extra_cols).agg(
        *(
            F.max(when(col("attribute") == attribute, code_and_label))["shown"].alias(
                column
            )
            for column, attribute in ATTRIBUTES.items()
        )
    )
