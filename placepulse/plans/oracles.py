"""DuckDB SQL that states what some queries return, used by the tests as oracles.

Each query's SQL lives in ``sql/<query>.sql`` beside this module and runs
over the input tables registered as views under their names.  ``$name`` stands for
the common table expression in ``sql/parts/name.sql``.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query that has one."""
    parts = {p.stem: p.read_text(encoding="utf-8").rstrip() for p in SQL_DIR.glob("parts/*.sql")}
    return {p.stem: Template(p.read_text(encoding="utf-8")).safe_substitute(parts) for p in sorted(SQL_DIR.glob("*.sql"))}
