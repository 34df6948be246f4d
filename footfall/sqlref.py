"""Access to the reference SQL files kept beside the operators they state (DuckDB dialect, over the input
tables registered as views under their names)."""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` from the package folder that holds it."""
    hits = sorted(_ROOT.rglob(f"{name}.sql"))
    if not hits:
        raise FileNotFoundError(f"no reference SQL named {name}")
    return hits[0].read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _ROOT.rglob("*.sql"))
