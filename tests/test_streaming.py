"""Tests that streaming jobs match the batch result regardless of input order, micro-batch boundaries and restarts."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millrace.jobs import discover_jobs
from millrace.sources.published import PublishedTable
from millrace.statements import build_statement
from millrace.streaming.customs import stream_customs_monthly
from millrace.streaming.event_log import EventLog
from millrace.streaming.flow import stream_delivery_invoice_match
from millrace.streaming.sinks import (
    MergeOnReadTable,
    SelfJoinSink,
    DeduplicatingAggregateSink,
)
from tests.awkward import generate_edge_case_tables
from tests.cases import MARCH
from tests.support import (
    assert_equals_sql,
    collect_by_key,
    collect_rows,
    run_sql,
    session_options,
    write_table,
)

TABLES = generate_edge_case_tables(seed=2)
VALID_ROW_FILTERS = {
    "mseg": "matnr IS NOT NULL AND menge IS NOT NULL AND shkzg IN ('S', 'H')",
    "customs": "calmonth SIMILAR TO '(19|20)[0-9]{2}(0[1-9]|1[0-2])'",
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_options(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def write_input_file(source_dir, table: str, part_index: int, num_parts: int) -> None:
    """Split the table's rows, in a fixed random order, into `num_parts` parts and write one as an input file."""
    rows = Random(4).sample(TABLES[table], len(TABLES[table]))
    write_table(
        source_dir / f"{table}.parquet" / f"part-{part_index}.parquet",
        table,
        rows[part_index::num_parts],
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_stock_net_movement", "mseg"),
        ("stream_weekly_goods_issues", "mseg"),
        ("stream_line_flow_status", "vbfa"),
        ("stream_delivery_invoice_match", "vbfa"),
        ("stream_customs_monthly", "customs"),
    ],
)
def test_stream_processes_new_files_after_restart(spark, tmp_path, name, table):
    job = discover_jobs()[name]
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    write_table(source / "vbap.parquet", "vbap", TABLES["vbap"])
    write_input_file(source, table, 0, 3)
    job(spark, source, output)
    write_input_file(source, table, 1, 3)
    write_input_file(source, table, 2, 3)
    assert (
        assert_equals_sql(
            job(spark, source, output, files_per_batch=1),
            str(source),
            build_statement(name),
        )
        > 0
    )


@pytest.mark.parametrize(
    ("name", "table", "step"),
    [
        ("stream_stock_net_movement", "mseg", (EventLog, "record")),
        ("stream_stock_net_movement", "mseg", (MergeOnReadTable, "upsert")),
        ("stream_customs_monthly", "customs", (MergeOnReadTable, "upsert")),
    ],
)
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, tmp_path, monkeypatch, name, table, step
):
    job = discover_jobs()[name]
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    write_input_file(source, table, 0, 2)
    write_input_file(source, table, 1, 2)
    original_write = getattr(*step)

    def fail_after_write(instance, batch_df, batch_id):
        result = original_write(instance, batch_df, batch_id)
        if batch_id == 1:
            raise OSError("stopped")
        return result

    with monkeypatch.context() as patch:
        patch.setattr(*step, fail_after_write)
        with pytest.raises(StreamingQueryException, match="stopped"):
            job(spark, source, output, files_per_batch=1)
    assert not spark.streams.active
    assert_equals_sql(
        job(spark, source, output, files_per_batch=1),
        str(source),
        build_statement(name),
    )

    _, invalid_rows = run_sql(
        str(source), f"FROM {table} WHERE ({VALID_ROW_FILTERS[table]}) IS NOT TRUE"
    )
    assert (
        spark.read.parquet(f"{output}/{name}/quarantine/rows").count()
        == len(invalid_rows)
        > 0
    )


def test_stream_without_files_returns_empty_table_and_preserves_session_config(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        stream_customs_monthly(spark, tmp_path)
    (tmp_path / "customs.parquet").mkdir()
    original_conf = spark.conf.getAll
    assert stream_customs_monthly(spark, tmp_path).count() == 0
    assert spark.conf.getAll == original_conf


def test_compaction_keeps_latest_row_per_key(spark, tmp_path):
    batches = [[("a", 0), (None, 0), ("b", 0)], [("a", 1)], [(None, 2)], [("c", 3)]]
    batch_dfs = [
        spark.createDataFrame(rows, "key string, value int") for rows in batches
    ]
    target = MergeOnReadTable(PublishedTable(spark, tmp_path), ["key"], fan_in=2)
    for batch_id in (0, 1, 2, 2, 3):
        target.upsert(batch_dfs[batch_id], batch_id)
    assert collect_by_key(target.read(), "key", "value") == {
        "a": 1,
        "b": 0,
        None: 2,
        "c": 3,
    }
    assert len(target.table.current().parts) <= 2


def test_files_scanned_per_batch_do_not_grow_with_history(spark, tmp_path):
    def make_batch_df(*weeks: int):
        return spark.createDataFrame(
            [("A", MARCH + timedelta(weeks=week)) for week in weeks], ["key", "day"]
        )

    agg_options = {
        "summarise": lambda df: df.groupBy("key").count(),
        "combine": [F.sum("count").alias("count")],
    }
    sink = DeduplicatingAggregateSink(
        make_batch_df(0), str(tmp_path), dated_by="day", keys=["key"], **agg_options
    )
    sink.stored.fan_in = 3
    file_counts, part_counts = [], []
    for batch_id in range(10):
        # Every batch also contains a duplicate of the first row.
        batch_df = make_batch_df(0, batch_id)
        file_counts.append(len(sink.log.earlier(batch_df, batch_id).inputFiles()))
        sink.add(batch_df, batch_id)
        part_counts.append(len(sink.stored.table.current().parts))
    assert file_counts == [0] + [1] * 9
    assert part_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_rows(sink.read()) == [("A", 10)]


def test_self_join_matches_at_window_boundaries_across_batches_and_replays(
    spark, tmp_path, monkeypatch
):
    start = datetime(2026, 3, 20, tzinfo=UTC)
    window = timedelta(hours=720)
    edges = [
        ("delivery", "in time", "M", start + window),
        ("order", "delivery", "J", start),
        ("delivery", "too late", "M", start + window + timedelta(microseconds=1)),
        ("delivery", "at once", "M", start),
    ]
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    for part_index, edge in enumerate(edges):
        row = dict(
            zip(("vbelv", "vbeln", "vbtyp_n", "created_at"), edge, strict=True),
            posnv="1",
            posnn="1",
        )
        write_table(
            source / "vbfa.parquet" / f"part-{part_index}.parquet", "vbfa", [row]
        )
    original_append = SelfJoinSink.append

    def append_twice(sink, batch_df, batch_id):
        original_append(sink, batch_df, batch_id)
        original_append(sink, batch_df, batch_id)

    monkeypatch.setattr(SelfJoinSink, "append", append_twice)
    matches_df = stream_delivery_invoice_match(spark, source, output, files_per_batch=1)
    assert collect_by_key(matches_df, "factura", "segundos") == {
        "at once": 0,
        "in time": window.total_seconds(),
    }
