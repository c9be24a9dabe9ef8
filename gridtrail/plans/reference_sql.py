"""Reference SQL texts kept beside the jobs as independent checks.

Each ``sql/<name>.sql`` file states, in plain DuckDB SQL over the tables
registered as views under their own names, what the job of the same name
returns.  They are written row-wise (``lag`` over fixes) so that they share
no logic with the chunked Spark formulation they check.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
