"""Expected-result SQL (DuckDB dialect) stating what a query returns, used to test the Spark jobs.

Each ``sql/<name>.sql`` file computes the result of the job of the same name from
the raw extracts, registered as views under their table names. Only queries
whose result does not depend on which repeated raw row a load keeps have one.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name -> expected-result SQL, from the ``sql`` folder."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
