"""Streaming aggregation of customs declarations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from millrace.functions.text import clean_text
from millrace.operators.customs import (
    get_malformed_rows,
    trade_aggregates,
    parse_valid_rows,
)
from millrace.sources.published import resolve_job_folder
from millrace.sources.tables import TableSource, stream_table
from millrace.streaming.runner import run_available_now
from millrace.streaming.sinks import AppendSink, UpsertSink


def stream_customs_monthly(
    spark: SparkSession,
    source: TableSource,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert monthly totals per exporter. Late data can update any month; rows without a valid month are quarantined."""
    job_folder = resolve_job_folder(spark, output, "stream_customs_monthly")
    raw_df = stream_table(spark, source, "customs", files_per_batch)
    totals_df = (
        parse_valid_rows(raw_df)
        .groupBy("periodo", clean_text("rut").alias("rut"))
        .agg(count("*").alias("filas"), *trade_aggregates())
    )
    totals_sink = UpsertSink(totals_df, f"{job_folder}/totals", ["periodo", "rut"])
    run_available_now(
        totals_sink, AppendSink(get_malformed_rows(raw_df), f"{job_folder}/quarantine")
    )
    return totals_sink.read()
