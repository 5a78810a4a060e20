"""Streaming aggregations of stock movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    isnotnull,
    isnull,
    sequence,
    when,
)

from millrace.functions.choices import case_when, holds
from millrace.functions.dates import to_utc_date
from millrace.functions.numbers import total
from millrace.operators.movements import (
    ISSUE,
    MOVEMENT_KEY,
    RECEIPT,
    filter_customer_issues,
    is_backdated,
    signed_quantity,
)
from millrace.operators.stock import PLACE_KEY
from millrace.sources.published import resolve_job_folder
from millrace.sources.tables import TableSource, stream_table
from millrace.streaming.runner import run_available_now
from millrace.streaming.sinks import AppendSink, DeduplicatingAggregateSink

_WINDOW_DAYS = 7


def stream_stock_net_movement(
    spark: SparkSession,
    source: TableSource,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain receipts, issues and net change per material and location. Invalid rows are quarantined."""
    folder = resolve_job_folder(spark, output, "stream_stock_net_movement")
    movements = stream_table(spark, source, "mseg", files_per_batch).withColumn(
        "motivo", _rejection_reason()
    )
    balance_sink = DeduplicatingAggregateSink(
        movements.where(isnull("motivo")).select(
            *MOVEMENT_KEY, *PLACE_KEY, "shkzg", "menge", "budat"
        ),
        f"{folder}/balances",
        dated_by="budat",
        keys=PLACE_KEY,
        summarise=_aggregate_balances,
        combine=[
            F.sum("movimientos").alias("movimientos"),
            *(total(name).alias(name) for name in ("entradas", "salidas", "neto")),
            F.max("ultima_fecha").alias("ultima_fecha"),
        ],
    )
    run_available_now(
        balance_sink,
        AppendSink(movements.where(isnotnull("motivo")), f"{folder}/quarantine"),
    )
    return balance_sink.read()


def stream_weekly_goods_issues(
    spark: SparkSession,
    source: TableSource,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain goods issues to customers per plant over seven-day sliding windows starting at each UTC midnight."""
    issues = filter_customer_issues(
        stream_table(spark, source, "mseg", files_per_batch)
    )
    window_sink = DeduplicatingAggregateSink(
        issues.select(*MOVEMENT_KEY, "werks", "menge", "budat", "entered_at"),
        resolve_job_folder(spark, output, "stream_weekly_goods_issues"),
        dated_by="budat",
        keys=["werks", "desde"],
        summarise=_aggregate_sliding_windows,
        combine=_window_aggregates(),
    )
    run_available_now(window_sink)
    return window_sink.read()


def _rejection_reason() -> Column:
    return case_when(
        (isnull("matnr"), "matnr is missing"),
        (isnull("menge"), "menge is missing"),
        (~holds(col("shkzg").isin(RECEIPT, ISSUE)), "shkzg is neither S nor H"),
    )


def _aggregate_balances(movements: DataFrame) -> DataFrame:
    return movements.groupBy(*PLACE_KEY).agg(
        count("*").alias("movimientos"),
        total(when(col("shkzg") == RECEIPT, col("menge"))).alias("entradas"),
        total(when(col("shkzg") == ISSUE, col("menge"))).alias("salidas"),
        total(signed_quantity()).alias("neto"),
        F.max("budat").alias("ultima_fecha"),
    )


def _aggregate_sliding_windows(issues: DataFrame) -> DataFrame:
    """Aggregate issues per plant and window, pre-aggregating by day to avoid exploding every row seven times."""
    return (
        issues.groupBy("werks", to_utc_date("entered_at").alias("day"))
        .agg(
            count("*").alias("movimientos"),
            total("menge").alias("unidades"),
            count_if(is_backdated()).alias("tardios"),
        )
        .withColumn(
            "desde", explode(sequence(date_sub("day", _WINDOW_DAYS - 1), "day"))
        )
        .groupBy("werks", "desde")
        .agg(*_window_aggregates())
    )


def _window_aggregates() -> list[Column]:
    return [
        F.sum("movimientos").alias("movimientos"),
        total("unidades").alias("unidades"),
        F.sum("tardios").alias("tardios"),
    ]
