"""Composition of the reference SQL that tests compare the plans with.

Each model's SQL reads the raw tables only, so a model's SQL is its body preceded by the SQL of
the models it reads, as common table expressions.
"""

from __future__ import annotations


def compose_sql(views: dict[str, str], body: str) -> str:
    """``WITH name AS (sql), ... body``."""
    ctes = ",\n".join(f"{name} AS (\n{sql.strip()}\n)" for name, sql in views.items())
    return f"WITH {ctes}\n{body.strip()}\n"
