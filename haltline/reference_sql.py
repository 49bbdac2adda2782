"""DuckDB SQL that states the result of the queries SQL can express.

Tests run each statement over the same Parquet tables registered as views
and compare with the Spark job.  The statements live in ``sql/`` beside
this module, one file per query, named after the query.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def query(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
