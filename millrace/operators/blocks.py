"""Credit and delivery blocks, reconstructed from each order's change log.

The change log is an array column on the order row, so none of these transformations needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    concat,
    date_add,
    get,
    greatest,
    inline_outer,
    isnotnull,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from millrace.functions.dates import days_between, seconds_between, to_utc_date
from millrace.functions.numbers import or_zero
from millrace.functions.text import trim_whitespace
from millrace.operators.orders import CREDIT_BLOCKED

CREDIT_FIELD, DELIVERY_FIELD = "CMGST", "LIFSK"
_BLOCK_FIELDS = (CREDIT_FIELD, DELIVERY_FIELD)


def with_blocks(orders_df: DataFrame) -> DataFrame:
    """Add `bloqueos`, an array of block intervals, each from a blocking value until the field's value next changes."""
    history_df = orders_df.withColumns(
        {field: _field_change_history(field) for field in _BLOCK_FIELDS}
    )
    changes_df = history_df.withColumns(
        {field: _drop_unchanged_entries(col(field)) for field in _BLOCK_FIELDS}
    )
    return changes_df.withColumn(
        "bloqueos", concat(*map(_block_intervals, _BLOCK_FIELDS))
    ).drop(*_BLOCK_FIELDS)


def explode_blocks(orders_df: DataFrame) -> DataFrame:
    """Return one row per block. Open blocks have a null end time and duration."""
    return (
        with_blocks(orders_df)
        .select("id_documento", inline_outer("bloqueos"))
        # Filter after the outer explode so Spark does not evaluate the arrays twice just to skip empty ones.
        .where(isnotnull("campo"))
        .withColumn("segundos", seconds_between("fecha_inicio", "fecha_fin"))
    )


def count_blocked_days(start_date: Column, end_date: Column, *fields: str) -> Column:
    """Count the distinct days from `start_date` to `end_date`, inclusive, that overlap a block on any of `fields`."""

    def to_date_range(block: Column) -> Column:
        block_end = least(to_utc_date(block["fecha_fin"]), end_date)
        return struct(
            to_utc_date(block["fecha_inicio"]).alias("start"),
            date_add(block_end, 1).alias("stop"),
        )

    def count_new_days(acc: Column, span: Column) -> Column:
        new_days = greatest(
            days_between(greatest(span["start"], acc["next"]), span["stop"]), lit(0)
        )
        return struct(
            (acc["days"] + new_days).alias("days"),
            greatest(acc["next"], span["stop"]).alias("next"),
        )

    spans = sort_array(
        transform(
            F.filter("bloqueos", lambda block: block["campo"].isin(*fields)),
            to_date_range,
        )
    )
    initial_state = struct(lit(0).cast("long").alias("days"), start_date.alias("next"))
    return or_zero(aggregate(spans, initial_state, count_new_days)["days"])


def _field_change_history(field: str) -> Column:
    def parse_log_entry(entry: Column, index: Column) -> Column:
        value = coalesce(trim_whitespace(entry["value_new"]), lit(""))
        return when(
            (entry["fname"] == field) & entry["changed_at"].isNotNull(),
            struct(
                entry["changed_at"].alias("at"),
                entry["changenr"],
                index,
                value.alias("value"),
            ),
        )

    return sort_array(array_compact(transform("cdpos", parse_log_entry)))


def _drop_unchanged_entries(history: Column) -> Column:
    return F.filter(
        history,
        lambda entry, index: ~entry["value"].eqNullSafe(
            get(history, index - 1)["value"]
        ),
    )


def _block_intervals(field: str) -> Column:
    changes = col(field)

    def to_interval(change: Column, index: Column) -> Column:
        is_blocking = (
            change["value"] == CREDIT_BLOCKED
            if field == CREDIT_FIELD
            else change["value"] != ""
        )
        return when(
            is_blocking,
            struct(change.alias("start"), get(changes, index + 1).alias("end")),
        )

    def to_block_record(block: Column, index: Column) -> Column:
        return struct(
            lit(field).alias("campo"),
            (index + 1).cast("long").alias("secuencia"),
            block["start"]["value"].alias("valor"),
            block["start"]["at"].alias("fecha_inicio"),
            block["end"]["at"].alias("fecha_fin"),
        )

    return transform(array_compact(transform(changes, to_interval)), to_block_record)
