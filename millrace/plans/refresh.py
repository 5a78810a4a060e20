"""Daily refresh job for the three ERP reports."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from millrace.concurrency import run_concurrently
from millrace.functions.dates import day
from millrace.functions.numbers import total
from millrace.operators.joins import union_by_name
from millrace.plans.exports import tracker
from millrace.plans.sales import report as sales
from millrace.plans.supply import stock
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.published import PublishedTable, resolve_job_folder
from millrace.sources.tables import TableSource, Tables, read_tables


@dataclass(frozen=True)
class Report:
    """A report definition: its source tables, build function, and the key and measure columns for control totals."""

    name: str
    sources: tuple[str, ...]
    build: Callable[[Tables, Settings], DataFrame]
    key: str
    measure: str


REPORTS = (
    Report(
        "domestic_sales_report",
        sales.SOURCES,
        sales.sales_report_rows,
        "id_documento",
        "m3_venta",
    ),
    Report(
        "export_orders_report",
        tracker.SOURCES,
        tracker.tracker_rows,
        "documento_de_ventas",
        "cta_ped_m3_b",
    ),
    Report(
        "stock_family_report",
        stock.FAMILY_SOURCE_TABLES,
        stock.family_rows,
        "material",
        "un_disponible_logistica",
    ),
)


def daily_report_refresh(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Publish the sales, export and stock reports for the run date, and return control totals for the published data.

    Nothing is written unless all sources pass validation. Each report commits its run date and row count along
    with its data, so a rerun only builds reports not yet published for that date. Use `force` to rebuild all
    reports, for example after correcting the day's replica or the settings.
    """
    tables = read_tables(
        spark,
        source,
        *dict.fromkeys(name for report in REPORTS for name in report.sources),
    )

    def refresh_report(report: Report) -> DataFrame:
        table = PublishedTable(spark, resolve_job_folder(spark, output, report.name))
        if (
            force
            or table.current().facts.get("run_date") != settings.run_date.isoformat()
        ):
            table.replace(report.build(tables, settings), run_date=settings.run_date)
        return table.read().agg(
            lit(report.name).alias("informe"),
            day(settings.run_date).alias("fecha_corte"),
            count("*").alias("filas"),
            count_distinct(report.key).alias("claves"),
            total(report.measure).alias("total"),
        )

    return union_by_name(
        run_concurrently(spark, [partial(refresh_report, report) for report in REPORTS])
    )
