"""DuckDB SQL stating what some queries return, written the plain way
(cross joins and filters) as an independent check of the Spark plans."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """Text of ``<name>.sql`` in this folder."""
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    """Names of the queries that have SQL here."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
