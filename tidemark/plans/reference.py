"""Reference SQL of the jobs, for DuckDB over the same tables.

Each job that has one keeps its SQL in `sql/<what it computes>.sql`.  The
trade-based ones continue the shared `clean_trades.sql` prefix, which parses,
validates and deduplicates the record log in plain SQL; `reference_sql` joins
the two.  Tests run these against the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Names defined by the shared prefix.
_PREFIX_NAMES = re.compile(r"\b(trades|parsed|flagged|minute_candles)\b")


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    if _PREFIX_NAMES.search(body):
        # A query with its own WITH list continues the prefix's list.
        body = re.sub(r"^\s*WITH\s", ", ", body, count=1, flags=re.IGNORECASE)
        return (SQL_DIR / "clean_trades.sql").read_text() + "\n" + body
    return text
