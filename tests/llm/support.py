"""Shared synthetic documents and helpers for the text operator tests."""

from __future__ import annotations

from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.llm.html_tree import parse_page
from millrace.llm.main_branch import select_content_elements
from millrace.statements import build_statement
from tests.support import get_physical_plan, collect_rows

_STOP_WORDS = "the of and to a in is that it for".split()
_SYLLABLES = "ba ke mi lo su ra te vo ni du pa le".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "two words",
    "Ünïcödé ß 😀 \xa0 \u2003 中文 \x1c\x85 \x00 end",
    "line\r\nline\r\n\nline\n",
    "x" * 200_000,
    "again and " * 60_000,
]


def prose(seed: int, n_words: int = 120) -> str:
    """Generate lines of random pseudo-words mixed with English stop words."""
    rng = Random(seed)

    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return "\n".join(
        " ".join(random_word() for _ in range(12)).capitalize() + "."
        for _ in range(n_words // 12)
    )


ARTICLE_BLOCKS = ["The title", prose(1, 12), prose(2, 12)]
ARTICLE_BODY_HTML = "<h1>{}</h1><p>{}</p><p>{}</p>".format(*ARTICLE_BLOCKS)


def alone(html: str) -> list[str]:
    """Extract the main-content text blocks of a page when no site tree is available for its host."""
    elements, blocks = parse_page("host", html)
    is_content = select_content_elements(elements, {}, 0.5)
    return [text for element, text in blocks if is_content[element]]


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return table(spark, rows, "doc_id long, text string")


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit(f"own {name}") for name in names})


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        node_name in get_physical_plan(df)
        for node_name in ("EvalPython", "InPandas", "InArrow")
    )


def assert_matches_sql_statement(df: DataFrame, corpus_dir: str, job_name: str) -> None:
    """Assert that a job's output matches its reference SQL run in DuckDB on the same corpus, ignoring row order."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{corpus_dir}/{table_name}.parquet'"
            )
        expected = connection.sql(build_statement(job_name))
        assert df.columns == expected.columns
        assert sorted(collect_rows(df)) == sorted(expected.fetchall()) != []
