"""Expected-result SQL (DuckDB dialect) stating what some jobs return, one file per job.

Each file reads the source tables by their names; tests run it over the same
Parquet tables and compare with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
