"""Reference implementations of each job in DuckDB SQL, used to validate the Spark results.

Each statement is a `<name>.sql` file next to its job and assumes the default settings. It refers to source
tables by name and declares dependencies on other statements with a `-- uses: a, b` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements, including those used only as dependencies."""
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained query, with the statement's dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = _load_sql_files()[cte_name]
            for line in _USES_DIRECTIVE_PATTERN.findall(sql):
                for dependency in line.split(","):
                    add_cte(dependency.strip())
            ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
