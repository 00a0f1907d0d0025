"""DuckDB SQL stating what some queries return, one ``NAME.sql`` file per query.

The SQL reads the mart's tables as views under their own names.  Tests run
it next to the Spark query on small tables and compare the results.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
