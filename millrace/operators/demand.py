"""Open demand, stock coverage and stock positioning by supply centre."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, isnull, when

from millrace.functions.choices import bucket_number, decode, case_when
from millrace.functions.dates import day, days_between
from millrace.functions.exact import ratio_at_least, rounded_sum, fraction_sum_term
from millrace.functions.numbers import QUANTITY_TYPE, or_zero, ratio, total
from millrace.operators.joins import attach
from millrace.operators.stock import volume_in_buckets, with_availability
from millrace.settings import Centre, Settings

_NETWORK_DEMAND = "m3_demanda_abierta_material_total"


def is_unexpired(settings: Settings) -> Column:
    """Return whether the order is still valid on the run date."""
    return col("fecha_vigencia") >= day(settings.run_date)


def is_open(settings: Settings) -> Column:
    """Return whether a line is open: its order has not expired and the line has no ship date."""
    return is_unexpired(settings) & isnull("fecha_envio")


def segment_columns(settings: Settings) -> dict[int, str]:
    """Map each urgency segment number to the name of its volume column."""
    return {
        number: f"m3_demanda_seg{number}"
        for number in range(1, len(settings.day_bands) + 2)
    }


def with_open_demand(lines: DataFrame, settings: Settings) -> DataFrame:
    """Add each line's open quantity, open volume and volume per urgency segment. Lines that are not open get zeros."""
    days_ahead = days_between(
        day(settings.run_date), "fecha_entrega_preferente_efectiva"
    )
    segment = when(is_open(settings), bucket_number(days_ahead, settings.day_bands))

    def measure_or_zero(condition: Column, measure: str) -> Column:
        return or_zero(when(condition, col(measure)))

    return lines.withColumns(
        {
            "segmento_dias": segment,
            "m3_demanda_abierta_total": measure_or_zero(
                segment.isNotNull(), "m3_venta"
            ),
            "un_demanda_abierta_total": measure_or_zero(
                segment.isNotNull(), "cantidad_base"
            ),
        }
        | {
            name: measure_or_zero(segment == number, "m3_venta")
            for number, name in segment_columns(settings).items()
        }
    )


def aggregate_demand_by_material(
    open_lines: DataFrame, settings: Settings
) -> DataFrame:
    """Return each material's open order count and its open volume, in total and per supply centre.

    Volumes are summed before rounding. Fractions with the same denominator sum exactly, and a material has
    only as many denominators as sales units. Grouping sets produce the distinct orders in the same pass.
    """
    by_denominator = ["material", "centro_abastecedor", "den"]
    by_order = ["material", "id_documento"]
    subtotals = (
        open_lines.where(isnotnull("material"))
        .select("material", "centro_abastecedor", "id_documento", "m3_exacto.*")
        .groupingSets([by_denominator, by_order], *by_denominator, "id_documento")
        .agg(F.sum("num").alias("num"))
        .withColumn("volume", fraction_sum_term(col("num"), col("den")))
    )
    volume = col("volume")
    return subtotals.groupBy("material").agg(
        count("id_documento").alias("docs_demanda_abierta"),
        rounded_sum(volume).alias(_NETWORK_DEMAND),
        *(
            rounded_sum(when(col("centro_abastecedor") == centre.name, volume)).alias(
                _centre_demand_column(centre)
            )
            for centre in settings.centres
        ),
    )


def centre_stock_and_demand(settings: Settings) -> tuple[Column, Column]:
    """Return the stock and demand at the row's supply centre, from the material's bucket volume and demand columns."""
    supply_centre = col("centro_abastecedor")
    stock = decode(
        supply_centre,
        {centre.name: volume_in_buckets(centre.buckets) for centre in settings.centres},
    )
    demand = decode(
        supply_centre,
        {
            centre.name: col(_centre_demand_column(centre))
            for centre in settings.centres
        },
    )
    return stock, or_zero(demand)


def positioning_category(
    local_stock: Column, local_demand: Column, threshold: Column | Decimal
) -> Column:
    """Classify whether the centre meets the coverage threshold and, if not, whether a stock transfer would fix it."""
    demand = col(_NETWORK_DEMAND)
    return case_when(
        (
            (local_demand == 0) | ratio_at_least(local_stock, local_demand, threshold),
            "Posicionado",
        ),
        (
            (demand > 0)
            & ratio_at_least(or_zero("m3_disponible_logistica"), demand, threshold),
            "Pendiente posicionar",
        ),
        otherwise="Sin stock total",
    )


def with_stock_categories(lines: DataFrame, settings: Settings) -> DataFrame:
    """Add coverage and positioning categories. Each line is compared with total stock; no stock is allocated."""
    stock = or_zero("m3_disponible_logistica")
    local_stock, local_demand = centre_stock_and_demand(settings)
    return lines.withColumns(
        {
            "stock_centro_abastecedor": local_stock,
            "m3_demanda_abierta_centro_zona": local_demand,
            "categoria_cobertura_stock": case_when(
                (stock <= 0, "Sin stock"),
                (stock < col("m3_venta"), "Stock parcial"),
                otherwise="Stock disponible",
            ),
            "categoria_posicionamiento_stock": positioning_category(
                local_stock, local_demand, settings.positioning_threshold
            ),
        }
    )


def compute_forward_coverage(
    open_lines: DataFrame, stock_units: DataFrame, settings: Settings
) -> DataFrame:
    """Compare open demand with available units per material, and find the first urgency segment with a stockout."""
    segment = col("segmento_dias")
    open_units = col("un_demanda_abierta_total")
    cumulative_columns = {
        number: f"_through_{number}" for number in segment_columns(settings)
    }
    demand = (
        open_lines.where(isnotnull("material"))
        .groupBy("material")
        .agg(
            total(open_units).alias("demanda"),
            *(
                when(
                    bool_or(segment == number),
                    F.sum(when(segment <= number, open_units)),
                ).alias(name)
                for number, name in cumulative_columns.items()
            ),
        )
    )
    broad_stock = col("disponible_amplio")
    stockout_segment = case_when(
        *(
            (col(name) > broad_stock, number)
            for number, name in cumulative_columns.items()
        )
    )
    return with_availability(
        demand.join(stock_units, "material", "left"), settings
    ).select(
        "material",
        "demanda",
        "disponible_estricto",
        "disponible_amplio",
        ratio(col("disponible_estricto"), col("demanda")).alias("cobertura_estricta"),
        ratio(broad_stock, col("demanda")).alias("cobertura_amplia"),
        stockout_segment.cast("long").alias("segmento_quiebre"),
    )


def with_coverage_by_date(
    open_lines: DataFrame, materials: DataFrame, settings: Settings
) -> DataFrame:
    """Add the material's cumulative demand at each line's preferred date, availability, horizon and coverage status.

    The running total is computed over daily aggregates rather than lines, to avoid a large sort on skewed materials.
    """
    date_col = "fecha_entrega_preferente_efectiva"
    availability = materials.select(
        "material", "disponible_estricto", "disponible_amplio", "horizonte_dias"
    )
    demand = col("demanda_acumulada")
    horizon = col("horizonte_dias")
    daily_demand = (
        open_lines.groupBy("material", date_col)
        .agg(F.sum("un_demanda_abierta_total").alias("demanda_acumulada"))
        .withColumn(
            "demanda_acumulada",
            F.sum(demand).over(Window.partitionBy("material").orderBy(date_col)),
        )
        .join(availability, "material")
    )
    coverage = case_when(
        (isnull("material"), "SIN_DATOS"),
        (demand <= col("disponible_estricto"), "CUBIERTO"),
        (demand <= col("disponible_amplio"), "CUBIERTO_EN_PLANTA"),
        (
            (horizon > 0) & (days_between(day(settings.run_date), date_col) >= horizon),
            "POR_PRODUCIR",
        ),
        otherwise="QUIEBRE",
    )
    coverage_columns = {
        "demanda_acumulada": demand.cast(QUANTITY_TYPE),
        "cobertura": coverage,
    }
    return attach(open_lines, daily_demand, "material", date_col).withColumns(
        coverage_columns
    )


def _centre_demand_column(centre: Centre) -> str:
    return f"m3_demanda_{centre.name.lower()}"
