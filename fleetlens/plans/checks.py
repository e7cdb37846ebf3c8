"""SQL statements of what the queries return, for DuckDB over the same tables.

Each ``sql/<query>.sql`` states one query's result in plain SQL over views
named like the input tables. A file whose first line is ``-- with: <base>``
builds on the shared definitions in ``sql/<base>.sql``. A line
``-- source <table>: <query>`` reads that table through the given query
everywhere in the statement (the streams' checks use it to leave out late
rows); ``@<name>`` is the statement of another query. The tests run these statements against the Spark queries on the same
data.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


SOURCE = re.compile(r"^-- source (\w+): (.+)$")


def sql_check(name: str) -> str:
    """The full SQL statement for query ``name``."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    first = text.splitlines()[0]
    statement = _body(text)
    if first.startswith("-- with:"):
        base = first.split(":", 1)[1].strip()
        statement = f"WITH RECURSIVE {_body((SQL_DIR / f'{base}.sql').read_text())}\n{statement}"
    for line in text.splitlines():
        m = SOURCE.match(line)
        if m:
            table, query = m.groups()
            if query.startswith("@"):
                query = sql_check(query[1:])
            statement = re.sub(rf"\bFROM {table}\b", lambda _: f"FROM ({query}) AS {table}", statement)
    return statement


def sql_checks() -> dict[str, str]:
    """All SQL statements by query name."""
    return {p.stem: sql_check(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
