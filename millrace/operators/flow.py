"""Deliveries, invoices, credit notes and returns per order line, derived from the document flow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from millrace.functions.choices import yes_no_flag
from millrace.functions.dates import MIN_DATE, day, days_between
from millrace.functions.lists import concat_distinct, bucket_by_key, lookup_bucketed
from millrace.functions.numbers import QUANTITY_TYPE
from millrace.operators.joins import attach, hint_sort_merge
from millrace.operators.orders import LINE_KEY

# Document types in the flow, and the billing types that distinguish a credit note from a physical return.
ORDER = "C"
DELIVERY = "J"
INVOICE = "M"
CREDIT = "O"
CANCELLATION = "N"
CREDIT_NOTE_TYPES = ("ZNC",)
RETURN_TYPES = ("ZDEV", "ZDV1")

_MOVEMENT_COMPLETE = "C"
_BILLING_FLAGS = {
    "factura": "facturado",
    "nota_credito": "tiene_nota_credito",
    "devolucion": "tiene_devolucion",
}


def filter_edges_by_target_type(vbfa: DataFrame, *document_types: str) -> DataFrame:
    """Return the edges whose target document has one of the given types."""
    return vbfa.where(col("vbtyp_n").isin(*document_types))


def goods_issue_date() -> Column:
    """Return a delivery's goods-issue date, which may only be a planned date, or null for the `MIN_DATE` sentinel."""
    return when(col("wadat_ist") != day(MIN_DATE), col("wadat_ist"))


def confirmed_issue_date() -> Column:
    """Return the actual goods-issue date. Null until the movement is complete, as the field may hold a planned date."""
    return when(col("wbstk") == _MOVEMENT_COMPLETE, goods_issue_date())


def later_documents(
    edges: DataFrame, documents: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each edge to its target document and delivery item. A `left` join keeps edges with no matching document."""
    items = bucket_by_key("lips", "posnr").alias("items")
    target_documents = documents.select(
        "vbeln", "vbtyp", "erdat", "wadat_ist", "wbstk", "fkart", "fkdat", items
    )
    delivered_quantity = lookup_bucketed("items", "lfimg", "posnr", col("posnn"))
    return attach(
        edges, hint_sort_merge(target_documents), "vbeln", how=how
    ).withColumn("lfimg", delivered_quantity)


def with_roll_up(lines: DataFrame, later: DataFrame, *measures: Column) -> DataFrame:
    """Add aggregates over each line's `later_documents`. All measures are computed in a single pass."""
    per_line = later.groupBy(
        col("vbelv").alias("id_documento"), col("posnv").alias("posicion")
    ).agg(*measures)
    return lines.join(hint_sort_merge(per_line), LINE_KEY, "left")


def delivery_aggregates() -> list[Column]:
    """Return aggregates for first delivery creation, last goods issue, lead time and total quantity, issued or not."""
    is_delivery = col("vbtyp_n") == DELIVERY
    created = F.min(when(is_delivery, col("erdat")))
    issued = F.max(when(is_delivery, goods_issue_date()))
    return [
        created.alias("fecha_creacion_entrega"),
        issued.alias("fecha_envio"),
        F.sum(when(is_delivery, col("lfimg")))
        .cast(QUANTITY_TYPE)
        .alias("cantidad_despachada"),
        days_between(created, issued).alias("dias_creacion_a_despacho"),
    ]


def billing_kind_conditions() -> dict[str, Column]:
    """Return the predicates that classify a subsequent document as an invoice, a credit note or a return.

    Notes are matched on billing type alone, because some are linked by an invoice edge; those match two kinds.
    """
    return {
        "factura": col("vbtyp_n") == INVOICE,
        "nota_credito": col("fkart").isin(*CREDIT_NOTE_TYPES),
        "devolucion": col("fkart").isin(*RETURN_TYPES),
    }


def invoice_date() -> Column:
    """Return the aggregate for the latest invoice date, for callers that need no other billing measure."""
    return _latest_date("factura", col("vbtyp_n") == INVOICE)


def billing_aggregates() -> list[Column]:
    """Return aggregates for the document numbers and latest date of each billing kind, and the invoice types."""
    conditions = billing_kind_conditions()
    return [
        *(
            concat_distinct(when(condition, col("vbeln"))).alias(f"numero_{kind}")
            for kind, condition in conditions.items()
        ),
        *(_latest_date(kind, condition) for kind, condition in conditions.items()),
        concat_distinct(when(conditions["factura"], col("fkart"))).alias(
            "tipos_factura"
        ),
    ]


def with_billing_flags(lines: DataFrame) -> DataFrame:
    """Add a flag for each billing kind. Documents without a billing date are ignored."""
    return lines.withColumns(
        {
            flag: yes_no_flag(isnotnull(f"fecha_{kind}"))
            for kind, flag in _BILLING_FLAGS.items()
        }
    )


def _latest_date(kind: str, condition: Column) -> Column:
    return F.max(when(condition, col("fkdat"))).alias(f"fecha_{kind}")
