"""Delivery and invoice document transformations: confirmed goods issues, tax folios, billing delays and returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    substr,
    when,
)

from millrace.functions.choices import decode, case_when, holds
from millrace.functions.dates import days_between
from millrace.functions.lists import size_or_zero, filter_entries
from millrace.functions.numbers import or_zero
from millrace.functions.text import document_key
from millrace.operators.flow import (
    DELIVERY,
    INVOICE,
    ORDER,
    RETURN_TYPES,
    confirmed_issue_date,
    filter_edges_by_target_type,
)
from millrace.operators.joins import attach, semi_join, hint_sort_merge
from millrace.operators.orders import BILL_TO, header_partner
from millrace.operators.transports import loads
from millrace.sources.scratch import materialize

# Maps each ERP document type to its national tax document type. The folio table also contains other types.
_FOLIO_TYPES = {DELIVERY: "GDE", INVOICE: "FAE"}
_FOLIO_PREFIX = "FE:"


def filter_documents_by_type(documents_df: DataFrame, *doc_types: str) -> DataFrame:
    """Return the documents of the given types."""
    return documents_df.where(col("vbtyp").isin(*doc_types))


def match_folios(documents_df: DataFrame) -> DataFrame:
    """Return the tax folio of each delivery and invoice, and whether each invoice references one of its own folios."""
    folios = col("own_folios")
    referenced_folio = col("quoted")
    has_reference = (col("vbtyp") == INVOICE) & col("xblnr").startswith(_FOLIO_PREFIX)
    is_match = holds(array_contains(folios, referenced_folio))
    match_status = case_when(
        (size_or_zero(folios) == 0, "SIN_FOLIO"),
        (col("vbtyp") == DELIVERY, "CON_FOLIO"),
        (is_match, "COINCIDE"),
        otherwise="DIFIERE",
    )
    return (
        filter_documents_by_type(documents_df, *_FOLIO_TYPES)
        .withColumns(
            {
                "own_folios": _folios(),
                "quoted": when(
                    has_reference, substr("xblnr", lit(len(_FOLIO_PREFIX) + 1))
                ),
            }
        )
        .select(
            "vbeln",
            "vbtyp",
            when(is_match, referenced_folio)
            .otherwise(array_min(folios))
            .alias("folio"),
            size_or_zero(folios).alias("folios"),
            match_status.alias("resultado"),
        )
    )


def compute_billing_delays(documents_df: DataFrame, vbfa: DataFrame) -> DataFrame:
    """Return each shipped delivery's invoice count and the days from goods issue to its first invoice."""
    edges_df = (
        filter_edges_by_target_type(vbfa, INVOICE)
        .select(col("vbelv").alias("entrega"), "vbeln")
        .distinct()
    )
    invoices_df = (
        attach(edges_df, documents_df.select("vbeln", "fkdat"), "vbeln", how="inner")
        .groupBy("entrega")
        .agg(count("*").alias("facturas"), F.min("fkdat").alias("fecha_factura"))
    )
    return (
        filter_documents_by_type(documents_df, DELIVERY)
        .select(
            col("vbeln").alias("entrega"), confirmed_issue_date().alias("fecha_salida")
        )
        .where(isnotnull("fecha_salida"))
        .join(invoices_df, "entrega", "left")
        .withColumns(
            {
                "facturas": or_zero("facturas"),
                "dias": days_between("fecha_salida", "fecha_factura"),
            }
        )
    )


def find_returned_invoices(
    documents_df: DataFrame, vbfa: DataFrame, vbak: DataFrame, vttk: DataFrame
) -> DataFrame:
    """Find invoices with a subsequent return and join them to their order, customer, delivery and transport."""
    returns_df = documents_df.where(col("fkart").isin(*RETURN_TYPES)).select(
        "vbeln", "fkdat"
    )
    returned_invoices_df = materialize(
        attach(vbfa, hint_sort_merge(returns_df), "vbeln", how="inner")
        .groupBy(col("vbelv").alias("factura"))
        .agg(
            count_distinct("vbeln").alias("devoluciones"),
            F.max("fkdat").alias("fecha_devolucion"),
        )
    )
    invoices_df = filter_documents_by_type(documents_df, INVOICE).select(
        col("vbeln").alias("factura"), array_min(_folios()).alias("folio")
    )

    def min_predecessor_id(doc_type: str) -> Column:
        return F.min(when(col("vbtyp_v") == doc_type, col("vbelv")))

    predecessors_df = (
        semi_join(vbfa, hint_sort_merge(returned_invoices_df), factura="vbeln")
        .groupBy(col("vbeln").alias("factura"))
        .agg(
            min_predecessor_id(ORDER).alias("pedido"),
            min_predecessor_id(DELIVERY).alias("entrega"),
        )
    )
    customers_df = vbak.select("vbeln", header_partner(BILL_TO).alias("cliente"))
    issue_dates_df = documents_df.select(
        "vbeln", confirmed_issue_date().alias("fecha_salida")
    )
    transports_df = (
        loads(vttk, "tknum").groupBy("entrega").agg(F.min("tknum").alias("transporte"))
    )
    return (
        returned_invoices_df.join(hint_sort_merge(invoices_df), "factura")
        .join(hint_sort_merge(predecessors_df), "factura", "left")
        .transform(attach, hint_sort_merge(customers_df), vbeln="pedido")
        .transform(attach, hint_sort_merge(issue_dates_df), vbeln="entrega")
        .transform(
            attach, hint_sort_merge(transports_df), entrega=document_key("entrega")
        )
    )


def _folios() -> Column:
    matching_entries = filter_entries(
        "zconfol", tipdoc=decode(col("vbtyp"), _FOLIO_TYPES)
    )
    return array_distinct(array_compact(matching_entries["nfolio"]))
