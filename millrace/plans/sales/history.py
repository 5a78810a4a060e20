"""Outcome history of domestic order lines, reconstructed from a single replica."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    lag,
    lead,
    row_number,
    when,
)

from millrace.functions.dates import day, days_between
from millrace.operators.flow import (
    DELIVERY,
    INVOICE,
    filter_edges_by_target_type,
    goods_issue_date,
)
from millrace.operators.fulfilment import outcome_as_of
from millrace.operators.joins import union_by_name
from millrace.operators.orders import LINE_KEY
from millrace.plans.domestic import FLOW_SOURCES, DomesticSales
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.tables import TableSource, read_tables

_LINE_TERM_COLUMNS = (
    "fecha_creacion",
    "fecha_limite",
    "fecha_vigencia",
    "cantidad_venta",
)
_EVENT_DATE_COLUMNS = ("fecha_envio", "fecha_factura")


def line_status_history(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build an SCD Type 2 history of each domestic line's outcome for point-in-time queries.

    The outcome on a given day uses only the documents created and the dates reached by then, while deadlines and
    quantities use their current values. Only dates on which the outcome can change are evaluated, not every day.
    """
    sales = DomesticSales.of(read_tables(spark, source, *FLOW_SOURCES), settings)
    valid_from = col("desde")
    outcome = col("categoria_cumplimiento")
    run_date = day(settings.run_date)
    line_window = Window.partitionBy(*LINE_KEY).orderBy(valid_from)
    snapshots = (
        union_by_name(
            [
                _build_milestone_events(sales.lines()),
                _build_document_events(sales.later_documents()),
            ]
        )
        .where(valid_from <= run_date)
        .groupBy(*LINE_KEY, valid_from)
        .agg(
            F.sum("lfimg").alias("lfimg"),
            *(
                F.max(name).alias(name)
                for name in _LINE_TERM_COLUMNS + _EVENT_DATE_COLUMNS
            ),
        )
        .withColumns(
            {
                name: F.max(name).over(line_window)
                for name in _LINE_TERM_COLUMNS + _EVENT_DATE_COLUMNS
            }
            | {"cantidad_despachada": F.sum("lfimg").over(line_window)}
        )
        .where(valid_from >= col("fecha_creacion"))
        .withColumn("categoria_cumplimiento", outcome_as_of(valid_from))
    )
    changes = snapshots.withColumn("before", lag(outcome).over(line_window)).where(
        ~outcome.eqNullSafe(col("before"))
    )
    valid_to = coalesce(date_sub(lead(valid_from).over(line_window), 1), run_date)
    return changes.withColumn("hasta", valid_to).select(
        *LINE_KEY,
        row_number().over(line_window).cast("long").alias("secuencia"),
        outcome,
        valid_from,
        "hasta",
        (days_between(valid_from, "hasta") + 1).alias("dias"),
        (col("hasta") == run_date).alias("es_actual"),
    )


def _build_milestone_events(lines: DataFrame) -> DataFrame:
    """Emit each line with its terms on its creation date, the day after its deadline and the day after its expiry."""
    past_due_dates = (date_add(name, 1) for name in ("fecha_limite", "fecha_vigencia"))
    return lines.select(
        *LINE_KEY,
        *_LINE_TERM_COLUMNS,
        explode(array("fecha_creacion", *past_due_dates)).alias("desde"),
    )


def _build_document_events(subsequent_documents: DataFrame) -> DataFrame:
    """Emit events for deliveries and invoices.

    A delivery's quantity takes effect on its creation date. A goods issue or billing date takes effect once it has
    been reached and the document has been created.
    """
    is_delivery = col("vbtyp_n") == DELIVERY
    document_date = when(is_delivery, goods_issue_date()).otherwise(col("fkdat"))

    def date_if_reached(condition: Column) -> Column:
        return when(condition & (document_date <= col("desde")), document_date)

    return (
        filter_edges_by_target_type(subsequent_documents, DELIVERY, INVOICE)
        .withColumn(
            "desde",
            explode(array_distinct(array("erdat", greatest("erdat", document_date)))),
        )
        .select(
            col("vbelv").alias("id_documento"),
            col("posnv").alias("posicion"),
            "desde",
            when(is_delivery & (col("desde") == col("erdat")), col("lfimg")).alias(
                "lfimg"
            ),
            date_if_reached(is_delivery).alias("fecha_envio"),
            date_if_reached(~is_delivery).alias("fecha_factura"),
        )
    )
