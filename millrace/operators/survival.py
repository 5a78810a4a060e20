"""Survival analysis of right-censored time-to-event data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, product


def kaplan_meier(durations: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate each group's survival probability (`still_waiting`) at each observed duration (`wait`).

    An input row is an observed event if `has_ended` is true and right-censored if it is false. The result counts these
    as `n_ended` and `n_censored`; `n_at_risk` counts all rows with at least that duration. Rows are aggregated before
    sorting, so each window partition holds one row per distinct duration.
    """
    has_ended = col("has_ended")
    window = Window.partitionBy(*group_cols)
    return (
        durations.groupBy(*group_cols, "wait")
        .agg(
            count_if(has_ended).alias("n_ended"),
            count_if(~has_ended).alias("n_censored"),
        )
        .withColumn(
            "n_at_risk",
            F.sum(col("n_ended") + col("n_censored")).over(
                window.orderBy(desc("wait"))
            ),
        )
        .withColumn(
            "still_waiting",
            product(1 - col("n_ended") / col("n_at_risk")).over(window.orderBy("wait")),
        )
    )
