"""Reference SQL for the jobs whose result is fixed by their definition.

Each ``tablehealth/jobs/sql/<job>.sql`` states, in DuckDB SQL over views
named as the tables, what the job of that name returns; the tests compare
each job with its statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "jobs" / "sql"


def load_oracle_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load_oracle_sql()
