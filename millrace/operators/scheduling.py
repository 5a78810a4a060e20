"""Scheduling of divisible work on production lines of different speeds, minimizing the delay at every due date.

A batch is the work for one material type and due date, and batches run earliest due date first. Each line takes a
share of a batch in proportion to its speed, so all lines finish it together with no idle time: no schedule could finish
the work due by any date sooner. Requirements are sequenced and split only where a line's share ends (McNaughton,
1959), so a batch has fewer segments than its requirements and lines combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, least, when

from millrace.functions.dates import day, days_between
from millrace.functions.numbers import ratio
from millrace.operators.joins import attach
from millrace.operators.running import with_running_total
from millrace.settings import Settings

_BATCH_KEY = ["mtart", "fecha_comprometida"]


def get_active_production_lines(production_lines: DataFrame) -> DataFrame:
    """Return active lines with `speed_before`, the total speed of lower-numbered lines of the same material type."""
    speed = col("m3_dia")
    speed_before = (
        F.sum(speed).over(Window.partitionBy("mtart").orderBy("linea")) - speed
    )
    active_lines = production_lines.where(col("activa") & (speed > 0))
    return active_lines.select(
        "mtart", "linea", speed, speed_before.alias("speed_before")
    )


def with_schedule_offsets(
    requirements: DataFrame, production_lines: DataFrame, settings: Settings
) -> DataFrame:
    """Add to each `neto_m3` requirement the offsets that `split_across_production_lines` needs.

    Also adds `sin_linea` (no production line is available) and `atraso_dias` (the delay at its due date). A due
    date with no cumulative work due is never late, even if it has passed.
    """
    batch_work = col("batch_work")
    work_due = col("work_due")
    total_speed = col("speed")
    delay_days = ratio(work_due, total_speed) - (
        days_between(day(settings.run_date), "fecha_comprometida") + 1
    )
    batches = (
        requirements.groupBy(*_BATCH_KEY)
        .agg(F.sum("neto_m3").alias("batch_work"))
        .withColumn(
            "work_due",
            F.sum(batch_work).over(
                Window.partitionBy("mtart").orderBy("fecha_comprometida")
            ),
        )
        .join(
            production_lines.groupBy("mtart").agg(F.sum("m3_dia").alias("speed")),
            "mtart",
        )
        .withColumn(
            "atraso_dias",
            when((work_due > 0) & (delay_days > 0), delay_days).otherwise(0.0),
        )
    )
    cumulative = with_running_total(
        requirements,
        "neto_m3",
        group=_BATCH_KEY,
        order=["material"],
        before="work_before",
    )
    return attach(cumulative, batches, *_BATCH_KEY).withColumn(
        "sin_linea", isnull(total_speed)
    )


def split_across_production_lines(
    requirements: DataFrame, production_lines: DataFrame
) -> DataFrame:
    """Split the output of `with_schedule_offsets` into the `m3` each `linea` produces from `inicio` to `fin`, in days.

    Volumes are multiplied by the material type's total speed before comparison. This keeps them exact, so rounding
    errors cannot create spurious segments.
    """
    batch_work = col("batch_work")
    total_speed = col("speed")
    line_speed = col("m3_dia")
    share_start = batch_work * col("speed_before")
    start = greatest(col("work_before") * total_speed, share_start)
    end = least(
        (col("work_before") + col("neto_m3")) * total_speed,
        share_start + batch_work * line_speed,
    )

    def to_days(scaled_volume: Column) -> Column:
        return ratio(
            col("work_due")
            - batch_work
            + ratio(scaled_volume - share_start, line_speed),
            total_speed,
        )

    return (
        attach(requirements, production_lines, "mtart", how="inner")
        .where(start < end)
        .withColumns(
            {
                "m3": ratio(end - start, total_speed),
                "inicio": to_days(start),
                "fin": to_days(end),
            }
        )
    )
