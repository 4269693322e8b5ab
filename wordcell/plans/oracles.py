"""SQL (DuckDB dialect) stating what some jobs return, over the
warehouse tables registered as views under their names. Used by the tests to
check the Spark plans; each file is named after the job it checks."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
