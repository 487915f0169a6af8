"""SQL statements, one ``.sql`` file per job beside the jobs, that state in plain SQL what a job
returns.  They run on DuckDB over the same tables registered as views and serve as tests."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
