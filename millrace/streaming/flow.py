"""Streaming jobs over the sales document flow."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    floor,
    struct,
    unix_micros,
)

from millrace.functions.dates import seconds_between, to_utc_date
from millrace.operators.flow import (
    CREDIT,
    DELIVERY,
    INVOICE,
    filter_edges_by_target_type,
)
from millrace.operators.joins import attach, union_by_name
from millrace.operators.orders import LINE_KEY, select_order_lines
from millrace.sources.published import resolve_job_folder
from millrace.sources.scratch import cached
from millrace.sources.tables import TableSource, read_table, stream_table
from millrace.streaming.runner import run_available_now
from millrace.streaming.sinks import AppendSink, SelfJoinSink, UpsertSink

_DOCUMENT_TYPES_BY_METRIC = {
    "entregas": DELIVERY,
    "facturas": INVOICE,
    "abonos": CREDIT,
}
_BILLING_WINDOW = timedelta(days=30)


def stream_line_flow_status(
    spark: SparkSession,
    source: TableSource,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain delivery, invoice and credit counts and the latest follow-on document for each order line.

    The first query filters edges to those of order lines; it is stateless, so Spark can split a skewed join. The
    second aggregates that output, so it only holds state for order lines. The lines are read once per call, not
    per batch.
    """
    folder = resolve_job_folder(spark, output, "stream_line_flow_status")
    vbfa = stream_table(spark, source, "vbfa", files_per_batch)
    incoming_edges = vbfa.withColumnsRenamed(
        {"vbelv": "id_documento", "posnv": "posicion"}
    ).drop("posnn", "vbtyp_v")
    with cached(
        select_order_lines(read_table(spark, source, "vbap")).select(
            *LINE_KEY, "material"
        )
    ) as lines:
        edge_sink = AppendSink(
            attach(incoming_edges, lines, *LINE_KEY, how="inner"), f"{folder}/edges"
        )
        run_available_now(edge_sink)

    edges = edge_sink.follow(files_per_batch)
    # Deduplicate for the counts only: a document counts once, but any of its edges may be the line's latest.
    documents = (
        filter_edges_by_target_type(edges, *_DOCUMENT_TYPES_BY_METRIC.values())
        .select(*LINE_KEY, "vbeln", "vbtyp_n")
        .dropDuplicates()
    )
    events = edges.select(
        *LINE_KEY, struct("created_at", "vbeln", "vbtyp_n", "material").alias("event")
    )
    latest_event = F.max("event")
    status = (
        union_by_name([documents, events])
        .groupBy(*LINE_KEY)
        .agg(
            latest_event["material"].alias("material"),
            *(
                count_if(col("vbtyp_n") == doc_type).alias(metric)
                for metric, doc_type in _DOCUMENT_TYPES_BY_METRIC.items()
            ),
            latest_event["vbeln"].alias("ultimo_documento"),
            latest_event["vbtyp_n"].alias("ultimo_tipo"),
            latest_event["created_at"].alias("ultimo_cambio"),
        )
    )
    status_sink = UpsertSink(status, folder, LINE_KEY)
    run_available_now(status_sink)
    return status_sink.read()


def stream_delivery_invoice_match(
    spark: SparkSession,
    source: TableSource,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match each delivery item to the invoice items that bill it within 30 days, regardless of arrival order."""
    edges = filter_edges_by_target_type(
        stream_table(spark, source, "vbfa", files_per_batch), DELIVERY, INVOICE
    )
    match_sink = SelfJoinSink(
        edges.withColumn("day", to_utc_date("created_at")).drop("vbtyp_v"),
        resolve_job_folder(spark, output, "stream_delivery_invoice_match"),
        dated_by="day",
        within_days=_BILLING_WINDOW.days,
        pair=_join_deliveries_to_invoices,
    )
    run_available_now(match_sink)
    return match_sink.read()


def _join_deliveries_to_invoices(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Join delivery edges in `earlier` to the invoice edges in `later` that follow within the billing window."""
    edge_columns = ("vbelv", "posnv", "vbeln", "posnn", "created_at")
    delivery_key = ["entrega", "posicion_entrega"]
    invoice_key = ["factura", "posicion_factura"]
    deliveries = (
        filter_edges_by_target_type(earlier, DELIVERY)
        .select(*edge_columns)
        .toDF(*LINE_KEY, *delivery_key, "delivered_at")
    )
    invoices = (
        filter_edges_by_target_type(later, INVOICE)
        .select(*edge_columns)
        .toDF(*delivery_key, *invoice_key, "billed_at")
    )
    window_us = _BILLING_WINDOW // timedelta(microseconds=1)
    delivered_us = unix_micros("delivered_at")
    billed_us = unix_micros("billed_at")
    # Bucket the range join by window length: a matching invoice falls in its delivery's bucket or the next.
    time_buckets = explode(
        array(
            floor(delivered_us / window_us),
            floor((delivered_us + window_us) / window_us),
        )
    )
    return (
        deliveries.withColumn("slot", time_buckets)
        .join(
            invoices.withColumn("slot", floor(billed_us / window_us)),
            [*delivery_key, "slot"],
        )
        .where((billed_us - delivered_us).between(0, window_us))
        .withColumn("segundos", seconds_between("delivered_at", "billed_at"))
        .select(*LINE_KEY, *delivery_key, *invoice_key, "segundos")
    )
