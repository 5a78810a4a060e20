"""Tests that jobs exactly match their reference SQL, where they have one, and that their physical plans scale."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from millrace.jobs import discover_jobs
from millrace.statements import build_statement, list_statement_names
from tests.support import assert_equals_sql, get_physical_plan, written_frames

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in list_statement_names() if name in JOBS]
PROPOSALS = [
    "customs_level_shifts",
    "freight_cost_allocation",
    "material_demand_forecast",
    "optimal_stock_allocation",
    "production_line_plan",
    "truck_load_packing",
]

# Matches cross joins, row-at-a-time Python UDFs, and the single-partition sort that an unpartitioned window requires.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort .*\n.*Exchange SinglePartition"
)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, awkward):
    """Yield a future per selected test case, keyed by job name and replica.

    The cases run in a thread pool because each spends most of its time in single-threaded query planning.
    """
    replica_paths = {"sample": sample, "awkward": awkward}

    def check_job(name: str, replica: str = "sample") -> int:
        description = f"{name} on {replica}"
        spark.sparkContext.setJobDescription(description)
        result_df = JOBS[name](spark, replica_paths[replica])
        for df in [
            result_df,
            *(
                df
                for job_description, df in captured_writes
                if job_description == description
            ),
        ]:
            assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(df))
        return (
            assert_equals_sql(result_df, replica_paths[replica], build_statement(name))
            if name in JOBS_WITH_SQL
            else result_df.count()
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    with written_frames() as captured_writes:
        yield {
            (case["name"], case.get("replica")): pool.submit(check_job, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("replica", ["sample", "awkward"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, replica):
    assert comparisons[name, replica].result() > 0


@pytest.mark.parametrize("name", PROPOSALS)
def test_proposal_job_has_scalable_physical_plans(comparisons, name):
    assert comparisons[name, None].result() > 0
