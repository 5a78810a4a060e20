"""Export study for a single firm: four summaries, a volume reconciliation, detail rows and notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    lit,
    map_from_arrays,
)

from millrace.functions.numbers import round_half_even, total
from millrace.operators.customs import (
    GROUPINGS,
    WidthParser,
    exporter_attribution,
    get_malformed_rows,
    geometric_volume_aggregates,
    filter_by_exporter,
    compute_subtotals,
    build_summaries,
    legacy_exporter_attribution,
    parse_valid_rows,
    reconcile_volumes,
    with_geometric_volume,
    with_size,
    with_unit_prices,
)
from millrace.operators.joins import union_by_name
from millrace.settings import DEFAULT_SETTINGS, Exporter, Settings
from millrace.sources.bundles import TableBundle, BundleFormat
from millrace.sources.published import resolve_job_folder
from millrace.sources.scratch import materialize
from millrace.sources.tables import TableSource, read_table

_DETAIL_COLUMNS = """
    periodo anio calmonth rut rut_original atribucion importador marca pais_destino tipo_familia tipo_subfamilia
    partida_arancelaria descripcion cantidad unidad_de_medida peso_neto volumen_m3 us_fob fob_m3 fob_kg
    via_de_transporte aduana numero_de_aceptacion m3_geometrico
""".split()

# Decimal places in the output tables.
_SUMMARY_DECIMALS = {"m3": 1, "peso_t": 1, "fob_usd": 0, "fob_m3": 1, "fob_kg": 3}
_RECONCILIATION_DECIMALS = dict.fromkeys(
    (
        "m3_reportado",
        "m3_geometrico",
        "peso_t",
        "geo_vs_reportado",
        "densidad_implicita_geo_kg_m3",
    ),
    2,
)

_WIDTH_PARSER_NOTES = {
    WidthParser.CORRECTED: "Se leen enteros, fracciones y números mixtos: 3/4 vale 0,75 y 1 1/2 vale 1,5.",
    WidthParser.LEGACY: "Lectura anterior: solo los mixtos con guion conservan la fracción, y 3/4 vale 3.",
}
_METHOD_NOTES = {
    "volumen": "La fuente estima los m3 a partir del peso, de modo que fob_m3 depende de la densidad que supone.",
    "validacion": "Compara esos m3 con largo x espesor x ancho en las filas declaradas en pies lineales.",
    "precios": "Son cocientes de sumas. fob_m3 usa solo el valor de las filas con volumen; fob_kg usa todas.",
}


def customs_exporter_detail(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the declarations of `settings.multi_id_exporter` by date, with attribution reason and unit prices."""
    exporter = settings.multi_id_exporter
    # Sorting reads its input twice, so materialize the exporter's rows to avoid rescanning the full table.
    exporter_rows = materialize(
        filter_by_exporter(read_table(spark, source, "customs"), exporter)
    )
    return _sort_by_date(
        _detail(exporter_rows, exporter_attribution(exporter), WidthParser.CORRECTED)
    )


def customs_multi_id_report(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    file_format: BundleFormat = "parquet",
) -> DataFrame:
    """Publish the study of `settings.multi_id_exporter` and return its unrounded summaries and volume reconciliation."""
    exporter = settings.multi_id_exporter
    study = ExporterStudy(
        read_table(spark, source, "customs"),
        exporter,
        exporter_attribution(exporter),
        WidthParser.CORRECTED,
    )
    return study.publish(
        resolve_job_folder(spark, output, "customs_multi_id_report"),
        settings,
        file_format,
    )


def customs_single_exporter_report(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    file_format: BundleFormat = "parquet",
) -> DataFrame:
    """Publish the study of `settings.single_id_exporter` using legacy rules, for comparability with past studies."""
    exporter = settings.single_id_exporter
    study = ExporterStudy(
        read_table(spark, source, "customs"),
        exporter,
        legacy_exporter_attribution(exporter),
        WidthParser.LEGACY,
    )
    return study.publish(
        resolve_job_folder(spark, output, "customs_single_exporter_report"),
        settings,
        file_format,
    )


class ExporterStudy:
    """Builds the tables of one study. The source is scanned once, and all summaries roll up the same subtotals."""

    def __init__(
        self,
        customs: DataFrame,
        exporter: Exporter,
        attribution: Column,
        width_parser: WidthParser,
    ) -> None:
        self._exporter = exporter
        self._reading = width_parser
        self._selected = materialize(filter_by_exporter(customs, exporter))
        self._detail = _detail(self._selected, attribution, width_parser)
        self._subtotals = materialize(
            compute_subtotals(self._detail, *geometric_volume_aggregates())
        )
        self._summaries = build_summaries(self._subtotals)
        self._check = reconcile_volumes(self._subtotals)

    def publish(
        self, folder: str, settings: Settings, file_format: BundleFormat
    ) -> DataFrame:
        """Overwrite the bundle in `folder` and return the unrounded union of the summaries and volume reconciliation."""
        tables = {
            _to_table_name(name): _round_measures(
                self._summaries.where(col("hoja") == name), keys, _SUMMARY_DECIMALS
            )
            for name, keys in GROUPINGS.items()
        }
        tables |= {
            "validacion_m3": _round_measures(
                self._check, ("anio",), _RECONCILIATION_DECIMALS
            ),
            "detalle": _sort_by_date(self._detail),
            "notas": self._notes(settings),
            "cuarentena": get_malformed_rows(self._selected),
        }
        TableBundle(self._detail.sparkSession, folder).replace(
            tables, file_format, run_date=settings.run_date
        )
        return union_by_name(
            [self._summaries, self._check.withColumn("hoja", lit("Validacion m3"))]
        )

    def _notes(self, settings: Settings) -> DataFrame:
        exporter = self._exporter
        notes = {
            "fecha_corte": settings.run_date.isoformat(),
            "filas": total("filas", "string"),
            "primer_mes": F.min("calmonth"),
            "ultimo_mes": F.max("calmonth"),
            "seleccion": f"RUT {', '.join(exporter.tax_ids)}, nombre {exporter.name} o marca {exporter.brand}.",
            "anchos": _WIDTH_PARSER_NOTES[self._reading],
            **_METHOD_NOTES,
        }
        keys = lit(list(notes))
        values = array(*map(lit, notes.values()))
        return self._subtotals.agg(map_from_arrays(keys, values).alias("notes")).select(
            explode("notes").alias("concepto", "nota")
        )


def _detail(
    exporter_rows: DataFrame, attribution: Column, width_parser: WidthParser
) -> DataFrame:
    df = with_unit_prices(
        with_geometric_volume(with_size(parse_valid_rows(exporter_rows)), width_parser)
    )
    return df.withColumn("atribucion", attribution).select(_DETAIL_COLUMNS)


def _sort_by_date(detail: DataFrame) -> DataFrame:
    return detail.orderBy("periodo", asc_nulls_last("pais_destino"))


def _round_measures(
    df: DataFrame, keys: tuple[str, ...], decimal_places: dict[str, int]
) -> DataFrame:
    measures = (
        round_half_even(col(name), digits).alias(name)
        for name, digits in decimal_places.items()
    )
    return df.select(*keys, "filas", *measures).orderBy(*keys)


def _to_table_name(title: str) -> str:
    return title.lower().replace(" ", "_").replace("ñ", "ni")
