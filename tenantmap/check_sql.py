"""DuckDB SQL that states the result of a query independently of Spark.

Each ``<query>.sql`` file beside the code of its query reads the stored tables as views
named after them. The tests run both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def _texts() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8").strip() for p in sorted(_ROOT.rglob("*.sql"))}


def expand(text: str, depth: int = 0) -> str:
    """Replace every ``{name}`` of a query or shared part in this package by its SQL."""
    for name, other in _texts().items():
        token = "{" + name + "}"
        if token in text:
            text = text.replace(token, expand(other, depth + 1) if depth < 4 else other)
    return text


def all_queries() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in the package.

    A query may use the result of another one by writing ``{name}`` where that query's
    SQL goes, e.g. ``WITH n AS ({build_nodes})``. Files whose name starts with ``_`` are
    shared parts only and state no query of their own.
    """
    return {name: expand(text) for name, text in _texts().items() if not name.startswith("_")}
