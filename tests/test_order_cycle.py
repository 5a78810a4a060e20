"""Test minimum-cost document alignment, time-to-invoice estimates with censoring, and scan and shuffle limits."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from functools import cache
from itertools import product

import pytest
from pyspark.sql.functions import col

from millrace.operators.conformance import cycle_alignment
from millrace.plans.logistics.documents import (
    cancelled_invoice_lines,
    document_flow_lineage,
    order_cycle_conformance,
    time_to_invoice_curve,
)
from millrace.plans.sales.report import domestic_sales_report
from tests.cases import TODAY, make_flow_edge
from tests.support import (
    collect_by_key,
    capture_job_frames,
    collect_rows,
    count_table_scans,
    session_options,
    measure_shuffle_bytes,
    write_tables,
)


def is_conformant(kinds: str) -> bool:
    return "N" not in kinds and all(
        kinds[:end].count("M") <= kinds[:end].count("J")
        for end in range(len(kinds) + 1)
    )


@cache
def is_within(kinds: str, n_edits: int) -> bool:
    """Return whether at most `n_edits` insertions and deletions can make the sequence conformant."""
    deletions = [kinds[:i] + kinds[i + 1 :] for i in range(len(kinds))]
    insertions = [
        kinds[:i] + kind + kinds[i:] for i in range(len(kinds) + 1) for kind in "JM"
    ]
    return is_conformant(kinds) or (
        n_edits > 0
        and any(is_within(edited, n_edits - 1) for edited in deletions + insertions)
    )


def test_alignment_matches_brute_force_edit_distance(spark):
    sequences = [
        "".join(kinds) for length in range(6) for kinds in product("JMN", repeat=length)
    ]
    rows = [
        (kinds, [(str(i), kind) for i, kind in enumerate(kinds)]) for kinds in sequences
    ]
    df = spark.createDataFrame(
        rows, "kinds string, events array<struct<vbeln: string, vbtyp_n: string>>"
    )
    aligned_df = df.select("kinds", cycle_alignment(col("events")).alias("found"))
    assert collect_by_key(aligned_df, "kinds", "found.deviations", "found.first") == {
        kinds: (
            next(n_edits for n_edits in range(6) if is_within(kinds, n_edits)),
            next(
                (
                    str(i)
                    for i in range(len(kinds))
                    if not is_conformant(kinds[: i + 1])
                ),
                None,
            ),
        )
        for kinds in sequences
    }


def test_conformance_matches_hand_computed_results(spark, tmp_path):
    dated_edges = [
        # The invoice is linked to both the order line and its delivery, but counts as a single event.
        *[("plain", "d1", "J", 1), ("plain", "i1", "M", 2), ("d1", "i1", "M", 9)],
        *[("twin", "d2", "J", 1), ("d2", "i2", "M", 1)],
        *[
            ("renewed", "d3", "J", 1),
            ("d3", "i3", "M", 2),
            ("i3", "c3", "N", 3),
            ("c3", "r3", "M", 4),
        ],
        *[("prepaid", "i4", "M", 1), ("prepaid", "d4", "J", 2)],
    ]
    replica = write_tables(
        tmp_path,
        vbap=[
            {"vbeln": order_id, "posnr": "1"}
            for order_id in ("plain", "twin", "renewed", "prepaid", "idle")
        ],
        vbfa=[
            make_flow_edge(*edge, created_at=datetime(2026, 3, day, tzinfo=UTC))
            for *edge, day in dated_edges
        ],
    )
    columns = (
        "eventos",
        "secuencia",
        "desviaciones",
        "primer_desvio",
        "lineas_secuencia",
    )
    assert collect_by_key(
        order_cycle_conformance(spark, replica), "id_documento", *columns
    ) == {
        "plain": (2, "J>M", 0, None, 2),
        "twin": (2, "J>M", 0, None, 2),
        "renewed": (4, "J>M>N>M", 2, "c3", 1),
        "prepaid": (2, "M>J", 1, "i4", 1),
        "idle": (0, "", 0, None, 1),
    }


def test_invoice_curve_matches_hand_computed_results(spark, tmp_path):
    # (shipped, billed) for each delivery, in days before the run date.
    deliveries = [(9, 10), (9, 7), (2, None), (2, -1), (9, 4), (9, None), (-1, None)]
    documents, edges = [], []
    for i, (shipped_days_ago, billed_days_ago) in enumerate(deliveries):
        documents.append(
            {
                "vbeln": f"d{i}",
                "vbtyp": "J",
                "wbstk": "C",
                "wadat_ist": TODAY - timedelta(shipped_days_ago),
            }
        )
        if billed_days_ago is not None:
            documents.append(
                {
                    "vbeln": f"i{i}",
                    "vbtyp": "M",
                    "fkdat": TODAY - timedelta(billed_days_ago),
                }
            )
            edges.append(make_flow_edge(f"d{i}", f"i{i}", "M"))
    curve_df = time_to_invoice_curve(
        spark, write_tables(tmp_path, likp_vbrk=documents, vbfa=edges)
    )
    assert sorted(collect_rows(curve_df)) == [
        (date(2026, 10, 1), 0, 6, 1, 0, pytest.approx(5 / 6)),
        (date(2026, 10, 1), 2, 5, 1, 2, pytest.approx(4 / 6)),
        (date(2026, 10, 1), 5, 2, 1, 0, pytest.approx(2 / 6)),
        (date(2026, 10, 1), 9, 1, 0, 1, pytest.approx(2 / 6)),
    ]


@pytest.mark.parametrize("job", [order_cycle_conformance, time_to_invoice_curve])
def test_empty_sources_return_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


@pytest.mark.parametrize(
    ("job", "most"),
    [
        (document_flow_lineage, 4),
        (order_cycle_conformance, 4),
        (cancelled_invoice_lines, 5),
    ],
)
def test_document_flow_scan_count_does_not_grow_with_depth(spark, tmp_path, job, most):
    chain = [make_flow_edge(str(i), str(i + 1), "M") for i in range(12)]
    replica = write_tables(tmp_path, vbap=[{"vbeln": "0", "posnr": "1"}], vbfa=chain)
    assert 0 < count_table_scans(job, spark, replica)["vbfa"] <= most


def test_sales_report_limits_scans_of_large_tables(spark, awkward):
    scan_counts = count_table_scans(domestic_sales_report, spark, awkward)
    assert (scan_counts["vbfa"], scan_counts["vbap"], scan_counts["vbak"]) == (1, 2, 4)


def measure_shuffle_bytes_per_edge(spark, data_dir, job) -> float:
    """Return shuffle bytes per edge when one line has a long rebilling chain that should not reshuffle the others."""
    order_ids = range(300)
    edges = [
        make_flow_edge(f"{parent_kind}{i}", f"{kind}{i}", kind)
        for i in order_ids
        for parent_kind, kind in ("CJ", "CM", "JM")
    ]
    edges += [
        make_flow_edge("M0" + "R" * depth, "M0R" + "R" * depth, "M")
        for depth in range(9)
    ]
    replica = write_tables(
        data_dir, vbap=[{"vbeln": f"C{i}", "posnr": "1"} for i in order_ids], vbfa=edges
    )
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return measure_shuffle_bytes(*capture_job_frames(job, spark, replica)) / len(
            edges
        )


def test_conformance_does_not_reshuffle_finished_lines_each_iteration(spark, tmp_path):
    assert (
        measure_shuffle_bytes_per_edge(spark, tmp_path, order_cycle_conformance) <= 1000
    )


def test_lineage_does_not_reshuffle_finished_lines_each_iteration(spark, tmp_path):
    assert measure_shuffle_bytes_per_edge(spark, tmp_path, document_flow_lineage) <= 750
