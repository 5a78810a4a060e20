"""Conditional column expressions: CASE WHEN, code mappings and bucketing."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, when


def case_when(*cases: tuple[Column, Any], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs. The first match wins; null conditions never match."""
    if not cases:
        return lit(otherwise)
    expr = when(*cases[0])
    for condition, value in cases[1:]:
        expr = expr.when(condition, value)
    return expr if otherwise is None else expr.otherwise(otherwise)


def decode(code: Column, mapping: Mapping[Any, Any], otherwise: Any = None) -> Column:
    """Look up a code in a small literal mapping."""
    return case_when(
        *((code == key, value) for key, value in mapping.items()), otherwise=otherwise
    )


def bucket_number(value: Column, upper_bounds: Sequence[Any]) -> Column:
    """Return the 1-based index of the first bound that is >= `value`, or `len(upper_bounds) + 1` if there is none."""
    cases = (
        (value <= bound, index) for index, bound in enumerate(upper_bounds, start=1)
    )
    return case_when(*cases, otherwise=len(upper_bounds) + 1).cast("long")


def label_at(index: Column, labels: Sequence[str]) -> Column:
    """Return the label at a 1-based index."""
    return get(lit(list(labels)), (index - 1).cast("int"))


def holds(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input yields false."""
    return reduce(operator.or_, conditions, lit(False))


def yes_no_flag(condition: Column) -> Column:
    """Return the flag used in reports: `S` (Spanish for yes) if the condition is true, otherwise `N`."""
    return when(condition, "S").otherwise("N")
