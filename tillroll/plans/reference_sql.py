"""Reference SQL (DuckDB dialect) stating what a job returns, for testing the Spark plans.

Each ``<job>.sql`` file beside the job modules reads the source tables as
views of the same names (``invoice_lines``, ``star_fact_sales``,
``star_dim_customer``, ``star_dim_product``) and returns the job's rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
