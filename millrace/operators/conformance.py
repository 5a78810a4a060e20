"""Conformance checking of order line documents against the expected cycle: each invoice follows its own delivery."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, coalesce, lit, struct, when

from millrace.functions.choices import decode
from millrace.operators.flow import DELIVERY, INVOICE


def cycle_alignment(events: Column) -> Column:
    """Return the minimum number of `deviations` from the order cycle and the `first` deviating document.

    `events` is an ordered array of (`vbeln`, `vbtyp_n`), and a deviation is an event insertion or deletion. A single
    replay finds the minimum: any event other than a delivery or invoice must be deleted, and an invoice with no
    unbilled delivery costs one deviation, whether it is deleted or a delivery is inserted before it.
    """

    def replay_event(state: Column, event: Column) -> Column:
        unbilled_count = state["unbilled"] + decode(
            event["vbtyp_n"], {DELIVERY: 1, INVOICE: -1}
        )
        deviation_state = state.withField(
            "deviations", state["deviations"] + 1
        ).withField("first", coalesce(state["first"], event["vbeln"]))
        return when(
            unbilled_count >= 0, state.withField("unbilled", unbilled_count)
        ).otherwise(deviation_state)

    initial_state = struct(lit(0), lit(0), lit(None)).cast(
        "struct<unbilled: int, deviations: bigint, first: string>"
    )
    return aggregate(events, initial_state, replay_event).dropFields("unbilled")
