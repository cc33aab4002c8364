"""Reference SQL of the batch jobs, for DuckDB over the same tables.

Each ``sql/<job>.sql`` states what the job of that name returns, written
independently of the Spark code, with the tables registered as views under
their own names.  Tests run both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
