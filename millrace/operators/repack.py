"""Detection of board orders that need repacking, and pack size suggestions to avoid it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    try_mod,
    upper,
    when,
)

from millrace.functions.choices import case_when, holds, label_at, yes_no_flag
from millrace.functions.exact import ratio_at_least, share
from millrace.functions.numbers import or_zero, ratio
from millrace.operators.units import PIECE
from millrace.settings import Settings

# Bands for the share of an order's lines that need repacking, in steps of 20 percentage points.
_SHARE_BANDS = ("0%", "Hasta 20%", "20-40%", "40-60%", "60-80%", "Sobre 80%")


def pack_rule_applies(settings: Settings) -> Column:
    """Check if a line is for boards sold by the piece through a channel that ships in packs."""
    return holds(
        upper("nivel_2").isin(*settings.repack_families)
        & upper("nivel_3").isin(*settings.repack_subfamilies)
        & (col("um_venta") == PIECE)
        & (col("unidades_por_paquete") > 0)
        & (col("cantidad_venta") > 0)
        & ~holds(col("canal_distribucion").isin(*settings.repack_exempt_channels))
    )


def with_repack(lines: DataFrame, settings: Settings) -> DataFrame:
    """Flag lines that need repacking and add their counts of full packs and loose pieces."""
    quantity = col("cantidad_venta")
    pack_size = col("unidades_por_paquete")
    remainder = col("_loose")
    rule_applies = remainder.isNotNull()
    needs_repack = remainder > 0
    return (
        lines.withColumn(
            "_loose", when(pack_rule_applies(settings), try_mod(quantity, pack_size))
        )
        .withColumns(
            {
                "aplica_repaqueteo": yes_no_flag(rule_applies),
                "es_repaqueteo": when(rule_applies, yes_no_flag(needs_repack)),
                "flag_repaqueteo": holds(needs_repack).cast("long"),
                "tipo_cantidad_vs_paquete": case_when(
                    (remainder == 0, "Múltiplo exacto"),
                    (remainder == quantity, "Menor a 1 paquete"),
                    (needs_repack, "Paquetes + sueltas"),
                ),
                "paquetes_completos": when(
                    needs_repack,
                    try_divide(quantity - remainder, pack_size).cast("long"),
                ),
                "piezas_repaqueteo": when(needs_repack, remainder),
            }
        )
        .drop("_loose")
    )


def order_repack_aggregates() -> list[Column]:
    """Return aggregate expressions for the count, share and band of an order's lines that need repacking."""
    repack_count = F.sum("flag_repaqueteo")
    line_count = count("*")
    band_index = ceil(repack_count * (len(_SHARE_BANDS) - 1) / line_count) + 1
    return [
        repack_count.alias("posiciones_repaqueteo_pedido"),
        line_count.alias("posiciones_pedido"),
        share(repack_count, line_count).alias("pct_repaqueteo_pedido"),
        label_at(band_index, _SHARE_BANDS).alias("categoria_repaqueteo_pedido"),
        band_index.alias("orden_categoria_repaqueteo_pedido"),
    ]


def count_lines_by_quantity(lines: DataFrame) -> DataFrame:
    """Count the lines subject to the pack rule per material and ordered quantity."""
    return (
        lines.where((col("aplica_repaqueteo") == "S") & isnotnull("material"))
        .groupBy(
            "material", "unidades_por_paquete", col("cantidad_venta").alias("cantidad")
        )
        .agg(count("*").alias("posiciones"))
        .withColumn("es_multiplo", try_mod("cantidad", "unidades_por_paquete") == 0)
    )


def compute_candidate_coverage(quantity_counts: DataFrame) -> DataFrame:
    """For each integer pack size up to the current one, compute the count and share of lines needing no repacking."""
    max_pack_size = floor("unidades_por_paquete").cast("long")
    candidates = (
        quantity_counts.groupBy("material", "unidades_por_paquete")
        .agg(F.sum("posiciones").alias("posiciones"))
        .select(
            "material",
            explode(_sequence_up_to(max_pack_size)).alias("paquete_candidato"),
            "posiciones",
        )
    )
    covered_lines = or_zero("posiciones_multiplo")
    counts_by_size = (
        quantity_counts.withColumn("paquete_candidato", explode(_divisor_pack_sizes()))
        .groupBy("material", "paquete_candidato")
        .agg(F.sum("posiciones").alias("posiciones_multiplo"))
    )
    return candidates.join(
        counts_by_size, ["material", "paquete_candidato"], "left"
    ).withColumns(
        {
            "posiciones_multiplo": covered_lines,
            "pct_multiplo": ratio(covered_lines, col("posiciones")),
        }
    )


def suggest_pack_sizes(quantity_counts: DataFrame, settings: Settings) -> DataFrame:
    """Return each material's modal quantity, current pack coverage and largest pack size meeting the coverage target.

    Every quantity is also counted under a null size. That row holds the material's totals, so one pass computes
    both the totals and the per-size counts.
    """
    size, line_count = col("size"), col("lines")
    counts_by_size = (
        quantity_counts.withColumn(
            "size", explode(array_append(_divisor_pack_sizes(), None))
        )
        .groupBy("material", "size")
        .agg(
            F.sum("posiciones").alias("lines"),
            F.sum(when(col("es_multiplo"), col("posiciones"))).alias("whole_packs"),
            F.max(struct("posiciones", "cantidad")).alias("usual"),
        )
        .withColumn("evaluated", F.max(line_count).over(Window.partitionBy("material")))
    )
    meets_target = size.isNotNull() & ratio_at_least(
        line_count, col("evaluated"), settings.pack_coverage_target
    )
    total_lines = F.max(line_count)
    mode = F.max("usual")
    best = F.max(when(meets_target, struct(size, line_count)))
    return counts_by_size.groupBy("material").agg(
        total_lines.alias("posiciones_evaluadas_material"),
        mode["cantidad"].alias("cantidad_mas_frecuente"),
        share(mode["posiciones"], total_lines).alias("pct_cantidad_mas_frecuente"),
        share(or_zero(F.max("whole_packs")), total_lines).alias(
            "pct_multiplo_paquete_actual"
        ),
        best["size"].alias("paquete_sugerido"),
        share(best["lines"], total_lines).alias("pct_multiplo_paquete_sugerido"),
    )


def _divisor_pack_sizes() -> Column:
    """Return the pack sizes up to the current one that evenly divide the row's quantity.

    Divisors come in pairs around the square root, so the search stops there instead of testing every pack size.
    """
    qty = when(col("cantidad") == floor("cantidad"), col("cantidad").cast("long"))
    pack_size = floor("unidades_por_paquete").cast("long")
    small_divisors = F.filter(
        _sequence_up_to(least(floor(sqrt(or_zero(qty))), pack_size)),
        lambda n: qty % n == 0,
    )
    divisors = array_union(
        small_divisors, transform(small_divisors, lambda n: (qty / n).cast("long"))
    )
    return coalesce(F.filter(divisors, lambda n: n <= pack_size), array())


def _sequence_up_to(stop: Column) -> Column:
    """Return the array [1, ..., `stop`], or null if `stop` is below 1, where `sequence` would count down."""
    return when(stop >= 1, sequence(lit(1).cast("long"), stop))
