"""Operators that link order lines to transports and aggregate freight costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    col,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    upper,
    when,
    xxhash64,
)

from millrace.functions.choices import case_when
from millrace.functions.dates import column_as_date
from millrace.functions.lists import deduplicate_by_key, filter_entries
from millrace.functions.numbers import (
    MONEY_TYPE,
    rescale_zero_decimal_amount,
    or_zero,
    total,
)
from millrace.functions.text import (
    column_as_string,
    clean_text,
    document_key,
    normalize_item_number,
    trim_whitespace,
)
from millrace.operators.flow import DELIVERY, filter_edges_by_target_type
from millrace.operators.joins import attach, semi_join
from millrace.settings import Settings
from millrace.sources.scratch import materialize

ERP_LINE_KEY = ["vbeln", "posnr"]
CONSOLIDATOR_COST_TYPE = "ZE18"


def filter_sea_transports(vttk: DataFrame, settings: Settings) -> DataFrame:
    """Return the transports with the configured sea transport type and mode."""
    return vttk.where(
        (trim_whitespace("shtyp") == settings.sea_transport_type)
        & (trim_whitespace("vsart") == settings.sea_transport_mode)
    )


def loads(vttk: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode transports into one row per listed delivery (`entrega`), with the given transport columns."""
    return vttk.select(explode("vttp").alias("entrega"), *columns).withColumn(
        "entrega", document_key("entrega")
    )


def get_line_deliveries(vbfa: DataFrame) -> DataFrame:
    """Return the deliveries of each order line, with all keys padded consistently with `loads`."""
    return filter_edges_by_target_type(vbfa, DELIVERY).select(
        document_key("vbelv").alias("vbeln"),
        normalize_item_number("posnv").alias("posnr"),
        document_key("vbeln").alias("entrega"),
    )


def get_first_transports(vbfa: DataFrame, vttk: DataFrame) -> DataFrame:
    """Return the first transport number and earliest creation date for each order line linked to `vttk`.

    The number is chosen by the raw date string and the date by its parsed value, so with mixed date
    formats the two can come from different transports. Transports are aggregated to one row per delivery
    before the join to avoid fan-out.
    """
    raw_date_sort_key = struct(column_as_string(vttk, "erdat"), "tknum")
    per_delivery = (
        loads(
            vttk,
            raw_date_sort_key.alias("first"),
            column_as_date(vttk, "erdat").alias("created"),
        )
        .groupBy("entrega")
        .agg(F.min("first").alias("first"), F.min("created").alias("created"))
    )
    return (
        attach(get_line_deliveries(vbfa), per_delivery, "entrega", how="inner")
        .groupBy(*ERP_LINE_KEY)
        .agg(
            F.min("first")["tknum"].alias("transporte_planificacion"),
            F.min("created").alias("fecha_creacion_transporte"),
        )
    )


def reconcile_bookings(lines: DataFrame, vbfa: DataFrame, vttk: DataFrame) -> DataFrame:
    """Compare each line's `booking` with the bookings on its transports. Line keys must already be padded.

    A delivery may have many lines and many bookings, so this avoids a many-to-many join between them.
    """
    lines = lines.withColumn("booking_norm", _normalise_booking("booking")).drop(
        "booking"
    )
    delivery_bookings = (
        loads(vttk, _normalise_booking("signi").alias("booking_norm"))
        .where(isnotnull("booking_norm"))
        .distinct()
    )
    line_deliveries = semi_join(
        get_line_deliveries(vbfa), lines.select(*ERP_LINE_KEY).distinct(), *ERP_LINE_KEY
    ).distinct()
    deliveries = materialize(
        attach(
            line_deliveries,
            delivery_bookings.groupBy("entrega").count(),
            "entrega",
            how="inner",
        )
    )
    line_bookings = attach(
        deliveries,
        lines.select(*ERP_LINE_KEY, "booking_norm").distinct(),
        *ERP_LINE_KEY,
        how="inner",
    )
    matched = (
        semi_join(line_bookings, delivery_bookings, "entrega", "booking_norm")
        .select(*ERP_LINE_KEY, "booking_norm")
        .distinct()
    )
    has_no_transport_booking = isnull("bookings_transporte")
    match_status = case_when(
        (
            isnull("booking_norm"),
            when(has_no_transport_booking, "SIN_BOOKING").otherwise("SOLO_TRANSPORTE"),
        ),
        (has_no_transport_booking, "SOLO_PEDIDO"),
        (col("_agrees"), "COINCIDE"),
        otherwise="DIFIERE",
    )
    return (
        lines.transform(
            attach,
            _count_distinct_bookings(deliveries, delivery_bookings),
            *ERP_LINE_KEY,
        )
        .transform(
            attach,
            matched.withColumn("_agrees", lit(True)),
            *ERP_LINE_KEY,
            "booking_norm",
        )
        .withColumns(
            {
                "bookings_transporte": or_zero("bookings_transporte"),
                "resultado": match_status,
            }
        )
        .drop("_agrees")
    )


def explode_freight_items(vttk: DataFrame, cost_type: str | None = None) -> DataFrame:
    """Explode each `tknum`'s freight items, optionally filtered by cost type, keeping the first of any duplicates."""
    entries = (
        array_compact("vfkp")
        if cost_type is None
        else filter_entries("vfkp", fkpty=cost_type)
    )
    return vttk.select("tknum", inline(deduplicate_by_key(entries, "fknum", "fkpos")))


def freight_amount(settings: Settings) -> Column:
    """Sum freight items as `importe`, rescaling the zero-decimal currency. Items must be grouped by currency."""
    stored_amount = total("netwr", MONEY_TYPE)
    is_zero_decimal = col("waers") == settings.centless_currency
    return (
        when(is_zero_decimal, rescale_zero_decimal_amount(stored_amount))
        .otherwise(stored_amount)
        .alias("importe")
    )


def aggregate_freight_by_carrier(
    vttk: DataFrame, cost_type: str, settings: Settings
) -> DataFrame:
    """Aggregate freight of one cost type by carrier and currency."""
    counts = count("*").alias("posiciones"), count_distinct("tknum").alias(
        "transportes"
    )
    return (
        explode_freight_items(vttk, cost_type)
        .groupBy("tdlnr", "waers")
        .agg(*counts, freight_amount(settings))
    )


def _count_distinct_bookings(
    deliveries: DataFrame, delivery_bookings: DataFrame
) -> DataFrame:
    """Count each line's distinct bookings: the `count` of its most-booked delivery plus those found only on the others.

    The count is computed once per distinct set of deliveries, identified by a 128-bit hash.
    """
    digest = array(*(bit_xor(xxhash64(lit(seed), "entrega")) for seed in range(2)))
    by_line = deliveries.groupBy(*ERP_LINE_KEY).agg(
        digest.alias("delivery_set"), F.max(struct("count", "entrega")).alias("main")
    )
    representative_lines = by_line.groupBy("delivery_set", "main").agg(
        F.min(struct(*ERP_LINE_KEY)).alias("line")
    )
    additional_counts = (
        attach(
            deliveries,
            representative_lines.select("delivery_set", "main", "line.*"),
            *ERP_LINE_KEY,
            how="inner",
        )
        .where(col("entrega") != col("main.entrega"))
        .transform(attach, delivery_bookings, "entrega", how="inner")
        .transform(
            attach,
            delivery_bookings,
            "booking_norm",
            entrega="main.entrega",
            how="left_anti",
        )
        .groupBy("delivery_set")
        .agg(count_distinct("booking_norm").alias("more"))
    )
    booking_count = col("main.count") + or_zero("more")
    return attach(by_line, additional_counts, "delivery_set").select(
        *ERP_LINE_KEY, booking_count.alias("bookings_transporte")
    )


def _normalise_booking(col_name: str) -> Column:
    return upper(clean_text(col_name))
