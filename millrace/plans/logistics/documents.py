"""Jobs for deliveries, invoices and the document flow that links them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from millrace.functions.choices import holds
from millrace.functions.dates import day, days_between, month_start
from millrace.functions.text import pack_pair, unpack_pair
from millrace.operators.billing import (
    compute_billing_delays,
    filter_documents_by_type,
    match_folios,
    find_returned_invoices,
)
from millrace.operators.conformance import cycle_alignment
from millrace.operators.flow import (
    CANCELLATION,
    CREDIT_NOTE_TYPES,
    DELIVERY,
    INVOICE,
    RETURN_TYPES,
    confirmed_issue_date,
    filter_edges_by_target_type,
    goods_issue_date,
)
from millrace.operators.graphs import shortest_paths
from millrace.operators.joins import attach, hint_sort_merge
from millrace.operators.orders import LINE_KEY
from millrace.operators.survival import kaplan_meier
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.scratch import materialize
from millrace.sources.tables import TableSource, read_table, read_tables


def confirmed_goods_issue(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each delivery's confirmed goods issue date, flagging deliveries that only have a planned date."""
    confirmed_date = confirmed_issue_date()
    return filter_documents_by_type(
        read_table(spark, source, "likp_vbrk"), DELIVERY
    ).select(
        col("vbeln").alias("entrega"),
        "wbstk",
        confirmed_date.alias("fecha_salida"),
        (goods_issue_date().isNotNull() & confirmed_date.isNull()).alias(
            "solo_planificada"
        ),
    )


def fiscal_folio_match(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the tax folio of each delivery and invoice, and whether the invoice references it."""
    return match_folios(read_table(spark, source, "likp_vbrk"))


def ship_to_invoice_days(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the days from each delivery's goods issue to its first invoice, or null if it was never billed."""
    tables = read_tables(spark, source, "likp_vbrk", "vbfa")
    return compute_billing_delays(tables["likp_vbrk"], tables["vbfa"])


def time_to_invoice_curve(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the Kaplan-Meier probability that a delivery is still unbilled after N days, per shipping month.

    Averaging only billed deliveries would understate the delay in recent months, so deliveries not billed by the
    run date are right-censored at that date. An invoice dated before the goods issue has a duration of 0 days.
    """
    run_date = day(settings.run_date)
    issue_date = col("fecha_salida")
    is_billed = holds(col("fecha_factura") <= run_date)
    duration = when(is_billed, greatest("dias", lit(0))).otherwise(
        days_between(issue_date, run_date)
    )
    shipped_deliveries = ship_to_invoice_days(spark, source).where(
        issue_date <= run_date
    )
    observations = shipped_deliveries.select(
        month_start(issue_date).alias("mes"),
        duration.alias("wait"),
        is_billed.alias("has_ended"),
    )
    return kaplan_meier(observations, ["mes"]).select(
        "mes",
        col("wait").alias("dias"),
        col("n_at_risk").alias("en_espera"),
        col("n_ended").alias("facturadas"),
        col("n_censored").alias("pendientes"),
        col("still_waiting").alias("prob_sin_factura"),
    )


def returned_invoice_monitor(spark: SparkSession, source: TableSource) -> DataFrame:
    """List invoices with returned goods, along with their folio, order, customer, delivery and transport."""
    tables = read_tables(spark, source, "likp_vbrk", "vbfa", "vbak", "vttk")
    return find_returned_invoices(
        tables["likp_vbrk"], tables["vbfa"], tables["vbak"], tables["vttk"]
    )


def document_flow_lineage(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return every document item downstream of each order line, with its hop count and whether it is a leaf node."""
    tables = read_tables(spark, source, "vbap", "vbfa")
    edges = _select_flow_edges(tables["vbfa"])
    paths = shortest_paths(edges, _select_origin_nodes(tables["vbap"]))
    non_leaf_nodes = edges.select("origin", lit(True).alias("continued")).distinct()
    return attach(paths, hint_sort_merge(non_leaf_nodes), origin="target").select(
        *_line_key(),
        *_target_key(),
        col("hops").alias("saltos"),
        isnull("continued").alias("es_final"),
    )


def order_cycle_conformance(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each order line's document sequence, its frequency and its deviations from the delivery-invoice cycle.

    A line's events are its downstream documents at any depth, ordered by first occurrence. A sequence conforms if it
    has only deliveries and invoices, and no prefix has more invoices than deliveries. `desviaciones` is the minimum
    number of insertions and deletions needed to conform, and `primer_desvio` is the first non-conforming document.
    """
    tables = read_tables(spark, source, "vbap", "vbfa")
    lines = _select_origin_nodes(tables["vbap"])
    vbfa = tables["vbfa"]
    sequence = col("sequence")
    reachable_items = (
        shortest_paths(_select_flow_edges(vbfa), lines)
        .drop("hops")
        .unionByName(lines.withColumn("target", col("origin")))
    )
    events = vbfa.select(
        pack_pair("vbelv", "posnv").alias("item"), "vbeln", "vbtyp_n", "created_at"
    )
    sequences = (
        attach(reachable_items, hint_sort_merge(events), item="target", how="inner")
        .groupBy("origin", "vbeln", "vbtyp_n")
        .agg(F.min("created_at").alias("time"))
        .groupBy("origin")
        .agg(
            sort_array(collect_list(struct("time", "vbeln", "vbtyp_n"))).alias(
                "sequence"
            )
        )
    )
    conformance = materialize(
        lines.join(sequences, "origin", "left")
        .withColumn("sequence", coalesce(sequence, array()))
        .withColumn("alignment", cycle_alignment(sequence))
        .select(
            *_line_key(),
            size(sequence).cast("long").alias("eventos"),
            array_join(sequence["vbtyp_n"], ">").alias("secuencia"),
            col("alignment.deviations").alias("desviaciones"),
            col("alignment.first").alias("primer_desvio"),
        )
    )
    return attach(
        conformance,
        conformance.groupBy("secuencia").agg(count("*").alias("lineas_secuencia")),
        "secuencia",
    )


def cancelled_invoice_lines(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count cancelled and active invoices, including reissues, for each order line with a cancelled invoice.

    The sales report treats a line as billed once it has any invoice, so a line with `facturas_vigentes` of 0 shows
    as billed there even though nothing is owed. Credit notes and returns are excluded, even when the document flow
    classifies them as invoices. Each invoice is counted once per line, however many of its items bill that line.
    """
    tables = read_tables(spark, source, "vbap", "vbfa", "likp_vbrk")
    vbfa = tables["vbfa"]
    billing_paths = shortest_paths(
        _select_flow_edges(filter_edges_by_target_type(vbfa, INVOICE, CANCELLATION)),
        _select_origin_nodes(tables["vbap"]),
    )
    credits_and_returns = (
        tables["likp_vbrk"]
        .where(col("fkart").isin(*CREDIT_NOTE_TYPES, *RETURN_TYPES))
        .select("vbeln")
    )
    invoice_items = (
        _select_flow_edges(
            attach(
                filter_edges_by_target_type(vbfa, INVOICE),
                credits_and_returns,
                "vbeln",
                how="left_anti",
            )
        )
        .select("target")
        .distinct()
    )
    cancelled_items = _select_flow_edges(
        filter_edges_by_target_type(vbfa, CANCELLATION)
    ).select(col("origin").alias("target"), lit(True).alias("void"))
    return (
        attach(
            billing_paths,
            invoice_items.join(cancelled_items.distinct(), "target", "left"),
            "target",
            how="inner",
        )
        .select(*_line_key(), *_target_key(), "void")
        .drop("item")
        .distinct()
        .groupBy(*LINE_KEY)
        .agg(
            count("void").alias("facturas_anuladas"),
            count_if(isnull("void")).alias("facturas_vigentes"),
        )
        .where(col("facturas_anuladas") > 0)
    )


def _select_flow_edges(vbfa: DataFrame) -> DataFrame:
    return vbfa.select(
        pack_pair("vbelv", "posnv").alias("origin"),
        pack_pair("vbeln", "posnn").alias("target"),
    )


def _select_origin_nodes(vbap: DataFrame) -> DataFrame:
    return vbap.select(pack_pair("vbeln", "posnr").alias("origin"))


def _line_key() -> list[Column]:
    return unpack_pair("origin", *LINE_KEY)


def _target_key() -> list[Column]:
    return unpack_pair("target", "documento", "item")
