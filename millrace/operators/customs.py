"""Customs declarations: type casting, exporter attribution, dimension parsing from free text, and summaries."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    col,
    concat,
    count,
    count_if,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    make_date,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    translate,
    try_divide,
    try_element_at,
    upper,
    when,
)

from millrace.functions.choices import any_of, case_when, holds
from millrace.functions.numbers import or_zero, parse_double, ratio, total
from millrace.functions.text import column_as_string, normalize_code, clean_text
from millrace.settings import Exporter

MEASURES = ("cantidad", "peso_neto", "volumen_m3", "us_fob")

# Grouping keys by summary name.
GROUPINGS = {
    "Destino x año": ("pais_destino", "anio"),
    "Destino x familia x año": ("pais_destino", "tipo_familia", "anio"),
    "Mensual x destino": ("calmonth", "pais_destino"),
    "Total x año": ("anio",),
}
SUMMARY_KEYS = ("pais_destino", "tipo_familia", "anio", "calmonth")

_MONTH_PATTERN = r"\A(19|[2-9][0-9])[0-9]{2}(0[1-9]|1[0-2])\z"

# Spellings of linear feet found in declarations, and the foot-to-metre and inch-to-metre conversion factors.
_LINEAR_FEET_CODES = ("LF", "PLF")
_LINEAR_FEET_PATTERN = r"(?U)P[IE]{2}L?\s*LIN|PIE LI"
_FOOT_M, _INCH_M = 0.3048, 0.0254

# A size starts with its thickness, as in `11,5MM X 2-1/4`.
_THICKNESS_PATTERN = r"(?U)(?<![0-9])([0-9]+(?:[.,][0-9]+)?)\s*MM\s*X\s*"


class WidthParser(Enum):
    """Regex patterns for parsing a width in inches."""

    # Matches `2-1/4`, `1 1/2`, `3/4` or `3`.
    CORRECTED = r"[0-9]+\s*[-\s]\s*[0-9]+/[0-9]+|[0-9]+/[0-9]+|[0-9]+"
    # Matches only `2-1/4` or `3`, so `3/4` parses as 3. Kept to reproduce studies that were published with it.
    LEGACY = r"[0-9]+(?:\s*-\s*[0-9]+/[0-9]+)?"


def has_valid_month(customs: DataFrame) -> Column:
    """Return whether `calmonth` is exactly in `yyyyMM` format, with a year of 1900 or later."""
    return holds(column_as_string(customs, "calmonth").rlike(_MONTH_PATTERN))


def get_malformed_rows(customs: DataFrame) -> DataFrame:
    """Return the raw rows that `parse_valid_rows` drops, with the rejection reason."""
    reason = case_when(
        (isnull("calmonth"), "calmonth is missing"),
        otherwise="calmonth is not a yyyyMM month from 1900 on",
    )
    return customs.where(~has_valid_month(customs)).withColumn("motivo", reason)


def strip_float_suffix(tax_id_col: str) -> Column:
    """Strip the trailing `.0` that tax ids have in extracts that went through a spreadsheet."""
    return regexp_replace(tax_id_col, r"\.0\z", "")


def parse_valid_rows(customs: DataFrame) -> DataFrame:
    """Keep rows with a valid month and parse their period, tax id and measures. Invalid numbers become null."""
    month = column_as_string(customs, "calmonth")
    year_month = month.try_cast("int")
    year = floor(year_month / 100)
    return customs.where(has_valid_month(customs)).withColumns(
        {
            "calmonth": month,
            "periodo": add_months(
                make_date(year.cast("int"), lit(1), lit(1)), year_month % 100 - 1
            ),
            "anio": year,
            "rut": strip_float_suffix("rut"),
            "rut_original": col("rut"),
        }
        | {name: parse_double(col(name)) for name in MEASURES}
    )


def filter_by_exporter(customs: DataFrame, exporter: Exporter) -> DataFrame:
    """Return the raw rows that match one of the exporter's tax ids, its name or its brand."""
    search_terms = (
        ("importador", exporter.name),
        ("marca", exporter.brand),
        ("variedad", exporter.brand),
    )
    return customs.where(
        any_of(col("rut").startswith(tax_id) for tax_id in exporter.tax_ids)
        | any_of(upper(column).contains(term.upper()) for column, term in search_terms)
    )


def exporter_attribution(exporter: Exporter) -> Column:
    """Label how a row matched the exporter: by tax id, or by name or brand with a missing or different tax id."""
    tax_id = clean_text("rut")
    name_match_suffix = lit(f", nombre/marca {exporter.name}")
    return case_when(
        (tax_id.isin(*exporter.tax_ids), concat(lit("RUT "), tax_id)),
        (tax_id.isNull(), concat(lit("sin RUT"), name_match_suffix)),
        otherwise=concat(lit("otro RUT "), tax_id, name_match_suffix),
    )


def legacy_exporter_attribution(exporter: Exporter) -> Column:
    """Return the legacy attribution label: an exact tax id match, falling back to the exporter's brand."""
    tax_id = col("rut")
    return when(tax_id.isin(*exporter.tax_ids), concat(lit("RUT "), tax_id)).otherwise(
        f"sin RUT, marca {exporter.brand}"
    )


def with_size(df: DataFrame) -> DataFrame:
    """Add the first size in the description as `medida`, its thickness, and whether the unit is linear feet.

    The full description is scanned only once; further size parsing runs on the short extracted substring.
    """
    size = regexp_extract(
        upper("descripcion"),
        f"{_THICKNESS_PATTERN}(?:{WidthParser.CORRECTED.value})",
        0,
    )
    unit = normalize_code("unidad_de_medida")
    return df.withColumn("medida", nullif(size, lit(""))).withColumns(
        {
            "espesor_mm": translate(
                regexp_extract("medida", _THICKNESS_PATTERN, 1), ",", "."
            ).try_cast("double"),
            "es_pie_lineal": holds(
                unit.isin(*_LINEAR_FEET_CODES) | unit.rlike(_LINEAR_FEET_PATTERN)
            ),
        }
    )


def with_geometric_volume(
    sized_df: DataFrame,
    parser: WidthParser = WidthParser.CORRECTED,
    width: str = "ancho_pulgadas",
    volume: str = "m3_geometrico",
) -> DataFrame:
    """Add the width in inches and, for linear feet, the bounding-box volume to the output of `with_size`."""
    width_text = regexp_extract("medida", f"{_THICKNESS_PATTERN}({parser.value})", 2)
    numbers = col("_numbers")
    whole, numerator, denominator = (
        try_element_at(numbers, lit(i)).try_cast("double") for i in (-3, -2, -1)
    )
    inches = when(F.size(numbers) == 1, denominator).otherwise(
        or_zero(whole) + try_divide(numerator, denominator)
    )
    box_volume = (
        col("cantidad") * _FOOT_M * col("espesor_mm") / 1000 * col(width) * _INCH_M
    )
    return (
        sized_df.withColumn(
            "_numbers", regexp_extract_all(width_text, lit("[0-9]+"), 0)
        )
        .withColumn(width, inches)
        .withColumn(volume, when(col("es_pie_lineal") & (box_volume > 0), box_volume))
        .drop("_numbers")
    )


def with_unit_prices(df: DataFrame) -> DataFrame:
    """Add each row's FOB price in USD per cubic metre and per kilogram."""
    fob = col("us_fob")
    return df.withColumns(
        {
            "fob_m3": ratio(fob, col("volumen_m3")),
            "fob_kg": ratio(fob, col("peso_neto")),
        }
    )


def compute_subtotals(df: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Pre-aggregate by month, destination and family, with any extra aggregates. All summaries roll up from this."""
    return df.groupBy(*SUMMARY_KEYS).agg(
        count("*").alias("filas"),
        *(F.sum(name).alias(name) for name in ("volumen_m3", "peso_neto", "us_fob")),
        F.sum(when(isnotnull("volumen_m3"), col("us_fob"))).alias("fob_con_volumen"),
        *extra_aggregates,
    )


def geometric_volume_aggregates() -> list[Column]:
    """Return aggregates over the rows that have a geometric volume, for use by `reconcile_volumes`."""
    has_geometric_volume = isnotnull("m3_geometrico")
    return [
        count_if(has_geometric_volume).alias("filas_medidas"),
        F.sum("m3_geometrico").alias("m3_geometrico"),
        F.sum(when(has_geometric_volume, col("volumen_m3"))).alias("volumen_medido"),
        F.sum(when(has_geometric_volume, col("peso_neto"))).alias("peso_medido"),
    ]


def trade_aggregates() -> list[Column]:
    """Return aggregates for total volume in cubic metres, weight in tonnes and FOB value in USD."""
    return [
        _sum("volumen_m3").alias("m3"),
        (_sum("peso_neto") / 1000).alias("peso_t"),
        _sum("us_fob").alias("fob_usd"),
    ]


def build_summaries(subtotals: DataFrame) -> DataFrame:
    """Roll up subtotals to all `GROUPINGS`, labelled in `hoja`. Each grouping excludes rows with a null in its keys.

    Prices are ratios of sums. The price per m³ includes only the value of rows that report a volume.
    """
    grouping_keys = array_compact(
        array(*(_grouping_set_key(name, keys) for name, keys in GROUPINGS.items()))
    )
    return (
        subtotals.select(
            inline(grouping_keys),
            "filas",
            "volumen_m3",
            "peso_neto",
            "us_fob",
            "fob_con_volumen",
        )
        .groupBy("hoja", *SUMMARY_KEYS)
        .agg(
            F.sum("filas").alias("filas"),
            *trade_aggregates(),
            ratio(_sum("fob_con_volumen"), _sum("volumen_m3")).alias("fob_m3"),
            ratio(_sum("us_fob"), _sum("peso_neto")).alias("fob_kg"),
        )
    )


def reconcile_volumes(subtotals: DataFrame) -> DataFrame:
    """Compare geometric and reported volume per year, given `geometric_volume_aggregates` at yearly or finer grain."""
    reported = _sum("volumen_medido")
    geometric = _sum("m3_geometrico")
    weight = _sum("peso_medido")
    return (
        subtotals.groupBy("anio")
        .agg(
            F.sum("filas_medidas").alias("filas"),
            reported.alias("m3_reportado"),
            geometric.alias("m3_geometrico"),
            (weight / 1000).alias("peso_t"),
            ratio(geometric, reported).alias("geo_vs_reportado"),
            ratio(weight, geometric).alias("densidad_implicita_geo_kg_m3"),
        )
        .where(col("filas") > 0)
    )


def _sum(name: str) -> Column:
    return total(name, "double")


def _grouping_set_key(name: str, keys: Sequence[str]) -> Column:
    fields = (col(key) if key in keys else lit(None).alias(key) for key in SUMMARY_KEYS)
    return when(
        ~any_of(isnull(key) for key in keys), struct(lit(name).alias("hoja"), *fields)
    )
