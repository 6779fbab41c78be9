"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL states
directly; the tests run it over the same tables and compare.  The files
live in ``sql/`` beside this module, one per job, named after the job."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
