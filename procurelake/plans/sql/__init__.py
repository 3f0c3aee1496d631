"""DuckDB statements that state independently what some jobs return.

Each ``<job>.sql`` file is a query over views named after the landing tables
(``suppliers``, ``purchase_orders``, ``incidents``); tests compare the job with it.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    folder = resources.files(__package__)
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
