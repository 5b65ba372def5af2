"""Raw inputs, file validation and the conformed movement and directory tables."""

from __future__ import annotations

from pathlib import Path

_CONFORMED_SQL = Path(__file__).with_name("conformed_tables.sql")


def reference_statement(select_sql: str) -> str:
    """A DuckDB statement: the reference definitions of the conformed tables, then ``select_sql``.

    The definitions (file_status, M, D, FIRST, R) are plain SQL over the raw
    tables and serve as an independent statement of what the Spark jobs compute.
    """
    body = select_sql.strip()
    if body[:4].upper() == "WITH":
        # the statement's own definitions continue the shared WITH-list
        body = "," + body[4:]
    return _CONFORMED_SQL.read_text() + "\n" + body + "\n"
