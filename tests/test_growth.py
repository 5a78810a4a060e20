"""Check that jobs avoid broadcasting unbounded tables and keep shuffled rows narrow."""

from __future__ import annotations

from millrace.jobs import discover_jobs
from tests import support

JOBS = discover_jobs()


def get_job_broadcast_tables(spark, job_name: str, replica: str) -> set[str]:
    return support.find_broadcast_tables(
        *support.capture_job_frames(JOBS[job_name], spark, replica)
    )


def test_stock_positioning_broadcasts_only_lookup_tables(spark, awkward):
    assert get_job_broadcast_tables(spark, "stock_positioning", awkward) == {"masters"}


def test_returned_invoice_monitor_broadcasts_no_tables(spark, awkward):
    assert get_job_broadcast_tables(spark, "returned_invoice_monitor", awkward) == set()


def test_sales_report_final_join_has_bounded_column_count(spark, awkward):
    plan = (
        JOBS["domestic_sales_report"](spark, awkward)
        ._jdf.queryExecution()
        .executedPlan()
    )
    last_join = next(
        node for node in support.walk_plan(plan) if node.nodeName().endswith("Join")
    )
    assert last_join.output().size() <= 20


def test_export_report_does_not_broadcast_raw_lines_or_materials(spark, awkward):
    _, *intermediate_dfs, published_df = support.capture_job_frames(
        JOBS["export_orders_report"], spark, awkward
    )
    assert "export_lines" not in support.find_broadcast_tables(published_df)
    assert "mara" not in support.find_broadcast_tables(*intermediate_dfs)


def test_lead_time_percentiles_broadcast_only_lookup_tables(spark, awkward):
    assert get_job_broadcast_tables(spark, "approx_lead_time_percentiles", awkward) == {
        "masters"
    }


def test_late_shipment_risk_broadcasts_only_lookup_tables(spark, awkward):
    assert get_job_broadcast_tables(spark, "late_shipment_risk", awkward) == {"masters"}


def test_rejection_reason_summary_broadcasts_only_lookup_tables(spark, awkward):
    assert get_job_broadcast_tables(spark, "rejection_reason_summary", awkward) == {
        "masters"
    }


def test_daily_backlog_broadcasts_only_lookup_tables(spark, awkward):
    assert get_job_broadcast_tables(spark, "open_backlog_daily", awkward) == {"masters"}
