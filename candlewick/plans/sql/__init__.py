"""DuckDB SQL stating the results of the queries that plain SQL can express.

Each ``<query>.sql`` file computes what the query of that name returns, over
the tables registered as views under their own names.  Tests compare the
Spark plans with them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file beside this module."""
    folder = resources.files(__name__)
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
