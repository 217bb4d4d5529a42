"""Reference implementations of each query in DuckDB SQL, used by the tests to verify results.

Each statement is stored in the ``sql`` folder next to its query. An optional first line ``-- uses: a, b``
declares dependencies on other statements, which can then be referenced as tables.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.stem: file.read_text("utf-8")
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }


def names() -> list[str]:
    return sorted(_load_sql_files())


def load_statement(name: str) -> str:
    return inline_dependencies(_load_sql_files()[name])


def inline_dependencies(sql: str) -> str:
    """Inline a statement's dependencies as CTEs, producing a single query over the tables of a data folder."""
    ctes = {name: _load_sql_files()[name] for name in _resolve_dependencies(sql)} | {
        "result": sql
    }
    definitions = ",\n".join(
        f"{name} as materialized (\n{query})" for name, query in ctes.items()
    )
    return f"with {definitions}\nselect * from result"


def _resolve_dependencies(sql: str) -> list[str]:
    header = sql.partition("\n")[0]
    direct_deps = (
        header.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        if header.startswith(_USES_DIRECTIVE)
        else []
    )
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_load_sql_files()[name]), name)
    ]
