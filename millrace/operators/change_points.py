"""Mean-shift change point detection using penalised dynamic programming (PELT; Killick et al., 2012)."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# The median absolute difference between two independent standard normal values.
_MEDIAN_ABS_DIFF_FACTOR = 0.9539


def with_segments(
    df: DataFrame, *, series: Sequence[str], order: str, value: str, least_noise: float
) -> DataFrame:
    """Add each row's zero-based `segment` in its series. Each series runs in one task, so aggregate by period first.

    A change point must reduce the squared error by more than would be expected from noise. The noise level is estimated
    from the median absolute first difference, which is robust to a few real shifts, and is floored at `least_noise`.
    """

    def assign_segments(table: pa.Table) -> pa.Table:
        table = table.sort_by(order)
        values = table[value].to_numpy()
        sigma = max(
            least_noise,
            (
                np.median(np.abs(np.diff(values))) / _MEDIAN_ABS_DIFF_FACTOR
                if len(values) > 1
                else 0
            ),
        )
        change_points = find_change_points(
            values, penalty=3 * sigma**2 * math.log(len(values))
        )
        return table.append_column(
            "segment",
            pa.array(
                np.searchsorted(change_points, np.arange(len(values)), side="right")
            ),
        )

    return df.groupBy(*series).applyInArrow(
        assign_segments, StructType([*df.schema]).add("segment", "long")
    )


def find_change_points(values: np.ndarray, penalty: float) -> list[int]:
    """Return the start index of every segment except the first.

    Minimises the squared error around the segment means plus `penalty` per change point.
    """
    prefix_sums = np.append(0, np.cumsum(values - values.mean()))
    # The total sum of squares is the same for every segmentation, so it is omitted from the costs.
    costs = np.zeros(len(prefix_sums))
    backpointers = np.zeros(len(prefix_sums), int)
    starts = np.array([0])
    for end in range(1, len(prefix_sums)):
        candidate_costs = costs[starts] - (
            prefix_sums[end] - prefix_sums[starts]
        ) ** 2 / (end - starts)
        costs[end], backpointers[end] = (
            candidate_costs.min() + penalty,
            starts[candidate_costs.argmin()],
        )
        # Prune starts whose cost exceeds the minimum by more than the penalty, since they can never be optimal.
        starts = np.append(starts[candidate_costs <= costs[end]], end)

    change_points, end = [], len(values)
    while end := int(backpointers[end]):
        change_points.append(end)
    return change_points[::-1]
