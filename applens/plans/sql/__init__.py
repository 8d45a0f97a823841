"""DuckDB statements stating what each query returns, one ``<query>.sql`` file each.

They read views named after the source tables and serve as independent
checks of the Spark jobs. Statements over joined applicant rows start with
``{applicant_rows}``, which stands for the typed tables ``b``, ``i``, ``e``, ``h``
and ``r`` and the rows ``raw`` and ``clean`` (``shared/applicant_rows.sql``).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def statements() -> dict[str, str]:
    """Every statement in this folder, keyed by the query it checks."""
    opening = (SQL_DIR / "shared" / "applicant_rows.sql").read_text().rstrip()
    return {p.stem: p.read_text().replace("{applicant_rows}", opening) for p in sorted(SQL_DIR.glob("*.sql"))}
