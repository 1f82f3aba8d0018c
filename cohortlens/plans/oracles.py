"""Reference SQL (DuckDB dialect) stating what some queries return, kept beside the runners.

Each file in ``sql/`` is named after the query it checks and reads the input tables as views named
``birth_records``, ``codebook``, ``sheet_headers`` and ``period_calendar``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_oracle_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
