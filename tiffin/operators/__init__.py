"""DataFrame-to-DataFrame operators: dimensions, facts, marts, checks, versions, labels and dashboard metrics.

``sql/`` holds plain DuckDB SQL stating what several jobs return, used to test them.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The SQL text stating what job ``name`` returns, over tables named as the raw tables."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
