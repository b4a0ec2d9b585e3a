"""Reference implementations of each query in plain DuckDB SQL.

The statements are stored in each package's ``sql`` directory. They favour clarity over speed, and
the tests validate the Spark jobs against them. A statement may reference the registers and other
statements by name.
"""

import re
from functools import cache
from pathlib import Path


def has_statement(name: str) -> bool:
    return name in _load_statements()


def statement(name: str) -> str:
    """Return the complete SQL for ``name``, which expects the registers to exist as views."""
    return prepend_ctes(f"SELECT * FROM {name}")


def prepend_ctes(sql: str) -> str:
    """Prepend a CTE for every statement that ``sql`` depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
            if name in _load_statements() and name not in ctes:
                collect_dependencies(_load_statements()[name])
                ctes[name] = _load_statements()[name]

    collect_dependencies(sql)
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{query})" for name, query in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM ({sql})" if ctes else sql


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
