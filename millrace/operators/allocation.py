"""Allocation of limited stock and proration of costs across orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, pmod

from millrace.functions.numbers import MONEY_TYPE, QUANTITY_TYPE, clamp, or_zero
from millrace.operators.running import with_running_total


def allocate_stock_in_order(
    demand_df: DataFrame,
    *,
    need: str,
    stock: str,
    group: Sequence[str],
    order: Sequence[str],
    served: str,
) -> DataFrame:
    """Allocate each group's `stock` to its rows, sorted by `order`, and add the allocated quantity as `served`.

    Each row receives up to its `need` from the stock left by earlier rows. A negative `need` is set to 0.
    """
    demand_df = demand_df.withColumn(need, greatest(need, lit(0)))
    cumulative_df = with_running_total(
        demand_df, need, group=group, order=order, before="_ahead"
    )
    remaining_stock = or_zero(stock) - col("_ahead")
    return cumulative_df.withColumn(
        served, clamp(remaining_stock, 0, col(need)).cast(QUANTITY_TYPE)
    ).drop("_ahead")


def prorate_amount(
    amount: Column, preceding_weight: Column, weight: Column, total_weight: Column
) -> Column:
    """Prorate `amount` by `weight / total_weight`, given the cumulative weight of the preceding rows.

    Rounds down the cumulative share rather than each share, so the shares sum exactly to `amount` and each is
    off by less than a cent.
    """

    def to_scaled_int(value: Column, scale: int) -> Column:
        return (value * scale).cast("decimal(38,0)")

    def cumulative_cents(cumulative_weight: Column) -> Column:
        product = to_scaled_int(amount, 100) * to_scaled_int(cumulative_weight, 1000)
        divisor = to_scaled_int(total_weight, 1000)
        return (product - pmod(product, divisor)) / divisor

    return (
        (
            cumulative_cents(preceding_weight + weight)
            - cumulative_cents(preceding_weight)
        )
        / 100
    ).cast(MONEY_TYPE)
