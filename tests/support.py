"""Test helpers for building small replicas, inspecting query plans, and comparing Spark results with SQL."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import combinations
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.sources.schemas import SCHEMAS
from millrace.statements import build_statement

_SPARK_TYPE_NAMES = {"varchar": "string", "timestampwithtimezone": "timestamp"}


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write the rows of a source table to a single Parquet file. Missing fields are written as null."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    if table_name == "export_lines":
        schema = schema.append(pa.field("pais_destino", pa.string()))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(replica_dir: Path, **tables: list[dict]) -> str:
    """Write a complete replica and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(replica_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(replica_dir)


def collect_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving row order and returning timezone-aware timestamps."""
    table = (frame.select(*columns) if columns else frame).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_by_key(frame: DataFrame, key: str, *columns: str) -> dict:
    """Map each row's unique key to a column value, or to a tuple of values if several columns are given."""
    rows = collect_rows(frame, key, *columns)
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is repeated"
    return values_by_key


def read_stored_rows(table_dir: str) -> list[dict]:
    """Read the rows of a Parquet table in file name order, without using Spark."""
    return [
        row
        for path in sorted(Path(table_dir).glob("*.parquet"))
        for row in pq.read_table(path).to_pylist()
    ]


@contextmanager
def session_options(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    previous_options = {name: spark.conf.get(name) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_options.items():
            spark.conf.set(name, value)


def get_physical_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def most_rows_in_a_step(frame: DataFrame) -> int:
    """Execute a DataFrame and return the largest output row count of any operator in its physical plan."""
    frame.collect()

    def get_max_output_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return get_max_output_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return get_max_output_rows(node.plan())
        rows_metric = node.metrics().get("numOutputRows")
        children = node.children()
        child_maxima = (
            get_max_output_rows(children.apply(i)) for i in range(children.size())
        )
        return max(
            [rows_metric.get().value() if rows_metric.isDefined() else 0, *child_maxima]
        )

    return get_max_output_rows(frame._jdf.queryExecution().executedPlan())


@contextmanager
def written_frames() -> Iterator[list[tuple[str | None, DataFrame]]]:
    """Capture a (job description, DataFrame) pair for every DataFrame staged or published within the context."""
    writes = []

    def make_spy(write: Callable) -> Callable:
        def record_and_write(writer: DataFrameWriter, *args, **options) -> None:
            writes.append(
                (
                    writer._spark.sparkContext.getLocalProperty(
                        "spark.job.description"
                    ),
                    writer._df,
                )
            )
            write(writer, *args, **options)

        return record_and_write

    with patch.multiple(
        DataFrameWriter,
        parquet=make_spy(DataFrameWriter.parquet),
        save=make_spy(DataFrameWriter.save),
    ):
        yield writes


def count_table_scans(
    job: Callable[..., DataFrame], spark: SparkSession, replica_dir: str
) -> Counter:
    """Count Parquet scans per table across the plans of a job's result and every DataFrame it writes."""
    with written_frames() as writes:
        result_df = job(spark, replica_dir)
    scan_counts = Counter()
    for frame in [result_df, *(frame for _, frame in writes)]:
        leaves = frame._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName().startswith("Scan parquet"):
                scan_counts[
                    Path(leaf.relation().location().rootPaths().head().getName()).stem
                ] += 1
    return scan_counts


def capture_job_frames(
    job: Callable[..., DataFrame], spark: SparkSession, replica_dir: str
) -> list[DataFrame]:
    """Run a job and return its result followed by every DataFrame it writes."""
    with written_frames() as writes:
        result_df = job(spark, replica_dir)
    return [result_df, *(frame for _, frame in writes)]


def walk_plan(node) -> Iterator:
    """Yield a physical plan node and all its descendants, including those inside adaptive query stages."""
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from walk_plan(node.plan())
    children = node.children()
    for i in range(children.size()):
        yield from walk_plan(children.apply(i))


def find_broadcast_tables(*frames: DataFrame) -> set[str]:
    """Return the tables these DataFrames plan to broadcast before runtime size statistics are available."""
    return {
        Path(scan.relation().location().rootPaths().head().getName()).stem
        for frame in frames
        for exchange in walk_plan(frame._jdf.queryExecution().executedPlan())
        if exchange.nodeName() == "BroadcastExchange"
        for scan in walk_plan(exchange)
        if scan.nodeName().startswith("Scan parquet")
    }


def measure_shuffle_bytes(*frames: DataFrame) -> int:
    """Execute the DataFrames and return their total uncompressed shuffle size in bytes."""
    for frame in frames:
        frame.collect()
    nodes = (
        node
        for frame in frames
        for node in walk_plan(frame._jdf.queryExecution().executedPlan())
    )
    return sum(
        node.metrics().apply("dataSize").value()
        for node in nodes
        if node.nodeName() == "Exchange"
    )


def run_sql(replica_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query against a replica and return its columns (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for path in (Path(replica_dir) / f"{name}.parquet" for name in SCHEMAS):
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
                )
        result = connection.sql(query)
        types = (str(dtype).lower().replace(" ", "") for dtype in result.types)
        columns = [
            (name, _SPARK_TYPE_NAMES.get(dtype, dtype))
            for name, dtype in zip(result.columns, types, strict=True)
        ]
        return columns, result.fetchall()


def run_sql_statement(replica_dir: str, statement_name: str) -> list[dict]:
    columns, rows = run_sql(replica_dir, build_statement(statement_name))
    return [
        dict(zip((column for column, _ in columns), row, strict=True)) for row in rows
    ]


def assert_equals_sql(frame: DataFrame, replica_dir: str, query: str) -> int:
    """Assert that schema and rows match the query, ignoring row order and float rounding. Return the row count."""
    columns, expected = run_sql(replica_dir, query)
    assert frame.dtypes == columns
    actual = collect_rows(frame)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order), strict=True
    ):
        differences = {
            name: pair
            for name, *pair in zip(frame.columns, actual_row, expected_row, strict=True)
            if not _values_match(*pair)
        }
        assert (
            not differences
        ), f"{differences} in the row that starts with {actual_row[:3]}"
    return len(actual)


def assert_valid_truck_packing(orders: list[dict], group_columns: list[str]) -> None:
    """Assert that each group's trucks are numbered consecutively, within capacity, and no two loads fit in one truck."""
    trucks_by_group = defaultdict(lambda: defaultdict(list))
    for order in orders:
        exceeds_capacity = (
            order["m3_pedido"] > order["max_vol"]
            or order["kg_pedido"] > order["max_kg"]
        )
        assert order["excede"] == exceeds_capacity == (order["camion"] is None)
        if not exceeds_capacity:
            trucks_by_group[
                order["max_vol"],
                order["max_kg"],
                *(order[name] for name in group_columns),
            ][order["camion"]].append(order)
    for (max_volume, max_weight, *_), trucks in trucks_by_group.items():
        assert sorted(trucks) == list(range(1, len(trucks) + 1))
        loads = [
            (sum(o["m3_pedido"] for o in load), sum(o["kg_pedido"] for o in load))
            for load in trucks.values()
        ]
        assert all(
            volume <= max_volume and weight <= max_weight for volume, weight in loads
        )
        assert all(
            a[0] + b[0] > max_volume or a[1] + b[1] > max_weight
            for a, b in combinations(loads, 2)
        )


def _order(row: tuple) -> tuple:
    exact_key = tuple(
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    )
    float_key = tuple(
        (1, float(f"{value:.9g}")) if isinstance(value, float) else (0,)
        for value in row
    )
    return exact_key, float_key


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
