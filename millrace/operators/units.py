"""Conversion of quantities to base units, cubic metres and kilograms.

There are two rule sets. Domestic rules always return a value: a missing ratio defaults to 1 and a missing
volume to 0. Export rules prefer the unit table to the material master volume and return null if neither is usable.
Conversion factors are exact fractions computed from the columns of `mara`.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    isnotnull,
    struct,
    transform,
    when,
)

from millrace.functions.choices import decode, case_when
from millrace.functions.exact import Fraction
from millrace.functions.lists import lookup_first, filter_entries
from millrace.functions.numbers import or_zero
from millrace.settings import Settings

NO_CONVERSION = "SIN_CONVERSION"
PIECE, PACK = "ST", "PAK"

# Conversion factors: volume units per cubic metre, and kilograms per weight unit.
_UNITS_PER_M3 = {"M3": 1, "DM3": 1000, "CDM": 1000, "L": 1000, "CM3": 1_000_000}
_KG_PER_UNIT = {
    "KG": Decimal(1),
    "G": Decimal("0.001"),
    "TO": Decimal(1000),
    "TON": Decimal(1000),
}

# Export volume sources in priority order, mapping each method label to its output column.
VOLUME_SOURCES = {
    "MARM_M3": "m3_marm_m3",
    "MARM_DM3": "m3_marm_dm3",
    "MARM_CM3": "m3_marm_cm3",
    "MARA_VOLUM": "m3_mara",
}


def pack_size() -> Column:
    """Return the number of pieces in the material's standard pack."""
    return array_max(filter_entries("marm", meinh=PACK)["umrez"])


def domestic_unit_volume(settings: Settings) -> Fraction:
    """Return cubic metres per base unit under the domestic rules."""
    scales = {unit: _UNITS_PER_M3[unit] for unit in settings.domestic_volume_units}
    return Fraction.of(or_zero("volum"), decode(col("voleh"), scales, otherwise=1))


def unit_ratios() -> Column:
    """Precompute the unit table's conversion ratios, once per material rather than once per order line."""

    def to_ratio_entry(entry: Column) -> Column:
        base_units = Fraction.of(entry["umrez"], entry["umren"])
        valid_ratio = when(base_units.estimate.isNotNull(), base_units.stored())
        return struct(entry["meinh"].alias("meinh"), valid_ratio.alias("ratio"))

    return transform("marm", to_ratio_entry).alias("unit_ratios")


def base_units_per_sales_unit(sales_unit: Column) -> Column:
    """Look up base units per sales unit in `unit_ratios` as a stored fraction, or null if there is no valid ratio."""
    return lookup_first("unit_ratios", "ratio", meinh=sales_unit)


def build_unit_conversions(mara: DataFrame, settings: Settings) -> DataFrame:
    """Return each material's unit ratios, pack size, and domestic volume and weights per base unit."""
    kg_factor = Fraction.of(decode(col("gewei"), _KG_PER_UNIT))
    return mara.select(
        col("matnr").alias("material"),
        unit_ratios(),
        pack_size().alias("unidades_por_paquete"),
        domestic_unit_volume(settings).stored().alias("m3_unidad"),
        (Fraction.of(col("brgew")) * kg_factor).stored().alias("kg_bruto_unidad"),
        (Fraction.of(col("ntgew")) * kg_factor).stored().alias("kg_neto_unidad"),
    )


def with_measures(lines: DataFrame) -> DataFrame:
    """Compute each line's base quantity, volume and weights from its `build_unit_conversions` columns.

    `m3_exacto` is the unrounded volume, for totals that must not accumulate rounding errors.
    """
    one, zero = (Fraction.of(value).stored() for value in (1, 0))
    converted = Fraction.of(col("cantidad_venta")) * Fraction.stored_in("_ratio")
    # Store the base quantity in temporary columns so the four measures do not each recompute it.
    temp_cols = {
        "_num": converted.num,
        "_den": converted.den,
        "_estimate": converted.estimate,
    }
    base_quantity = Fraction(*map(col, temp_cols))
    volume = base_quantity * Fraction.stored_in("m3_unidad")
    return (
        lines.withColumns(
            {
                "_ratio": coalesce(base_units_per_sales_unit(col("um_venta")), one),
                "m3_unidad": coalesce("m3_unidad", zero),
            }
        )
        .withColumns(temp_cols)
        .withColumns(
            {
                "cantidad_base": base_quantity.rounded(),
                "m3_exacto": volume.stored(),
                "m3_venta": volume.rounded(),
                "kg_venta": (
                    base_quantity * Fraction.stored_in("kg_bruto_unidad")
                ).rounded(),
                "kg_neto_venta": (
                    base_quantity * Fraction.stored_in("kg_neto_unidad")
                ).rounded(),
            }
        )
        .drop(
            *temp_cols,
            "_ratio",
            "unit_ratios",
            "m3_unidad",
            "kg_bruto_unidad",
            "kg_neto_unidad",
        )
    )


def with_export_volume(mara: DataFrame) -> DataFrame:
    """Add cubic metres per base unit under the export rules.

    Adds one column per entry in `VOLUME_SOURCES`. The first non-null source determines `m3_por_unidad`,
    its exact form `m3_por_unidad_exacto` and `metodo_conversion_m3`.
    """
    volume, unit = col("volum"), col("voleh")
    master_volume = Fraction.of(volume, decode(unit, _UNITS_PER_M3))
    candidates = (
        *(_largest_unit_volume(scale) for scale in (1, 1000, 1_000_000)),
        when((volume != 0) & unit.isin(*_UNITS_PER_M3), master_volume.stored()),
    )
    source_cols = list(VOLUME_SOURCES.values())
    double_values = {
        name: Fraction.stored_in(name).nearest_double() for name in source_cols
    }
    method_cases = ((isnotnull(name), label) for label, name in VOLUME_SOURCES.items())
    return mara.withColumns(
        dict(zip(source_cols, candidates, strict=True))
    ).withColumns(
        {
            **double_values,
            "m3_por_unidad_exacto": coalesce(*source_cols),
            "m3_por_unidad": coalesce(*double_values.values()),
            "metodo_conversion_m3": case_when(*method_cases, otherwise=NO_CONVERSION),
        }
    )


def _largest_unit_volume(scale: int) -> Column:
    """Return the largest volume among unit table entries with `scale` units per cubic metre, as a stored fraction."""
    units = [
        unit for unit, units_per_m3 in _UNITS_PER_M3.items() if units_per_m3 == scale
    ]

    def to_sortable_volume(entry: Column) -> Column:
        volume = Fraction.of(entry["umren"], entry["umrez"] * Decimal(scale))
        is_valid = entry["meinh"].isin(units) & volume.estimate.isNotNull()
        return when(is_valid, struct(volume.estimate, volume.stored().alias("exact")))

    return array_max(transform("marm", to_sortable_volume))["exact"]
