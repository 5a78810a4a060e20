"""Repacking metrics for domestic board orders, and pack size suggestions to reduce repacking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.orders import LINE_KEY
from millrace.operators.repack import (
    compute_candidate_coverage,
    order_repack_aggregates,
    suggest_pack_sizes,
    count_lines_by_quantity,
)
from millrace.plans.domestic import DomesticSales
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.tables import TableSource, read_tables


def line_repack(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag domestic lines that need repacking and split their quantity into whole packs and loose pieces."""
    return _lines(spark, source, settings).select(
        *LINE_KEY,
        "aplica_repaqueteo",
        "es_repaqueteo",
        "flag_repaqueteo",
        "tipo_cantidad_vs_paquete",
        "paquetes_completos",
        "piezas_repaqueteo",
    )


def order_repack_share(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the share of each domestic order's lines that the warehouse has to repack."""
    return (
        _lines(spark, source, settings)
        .groupBy("id_documento")
        .agg(*order_repack_aggregates())
    )


def quantity_histogram(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count lines by board and ordered quantity, flagging quantities that are a multiple of the pack size."""
    return count_lines_by_quantity(_lines(spark, source, settings))


def pack_candidate_coverage(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the lines that would need no repacking, for each board and candidate pack size up to its current one."""
    return compute_candidate_coverage(quantity_histogram(spark, source, settings))


def pack_size_analysis(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each board's most frequent order quantity and the largest pack size that would cover most of its lines."""
    return suggest_pack_sizes(quantity_histogram(spark, source, settings), settings)


def _lines(spark: SparkSession, source: TableSource, settings: Settings) -> DataFrame:
    sales = DomesticSales.of(
        read_tables(spark, source, "vbak", "vbap", "mara", "zrc"), settings
    )
    return sales.with_repack(sales.lines())
