"""DuckDB SQL for load jobs, stating every column but the fresh surrogate ids.

Which new id an inserted row gets is free, so this SQL leaves the id column
out; tests compare it with the load's result without that column.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load_sql() -> dict[str, str]:
    """Query name to SQL text for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
