"""Independent DuckDB statements of what queries return, used as tests.

Each ``<query>.sql`` file lies beside the module that implements the query and
reads the input tables as views named ``store_order_items``, ``store_orders``,
``order_item_updates`` and ``fiscal_calendar``. ``as_of`` is today
(``current_date``), as for the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_FOLDERS = ["operators", "plans", "sources", "functions", "streaming"]


def sql_files() -> dict[str, Path]:
    """Query name -> its SQL file."""
    found: dict[str, Path] = {}
    for folder in _FOLDERS:
        for path in sorted((_PACKAGE / folder).glob("*.sql")):
            found[path.stem] = path
    return found


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {name: path.read_text() for name, path in sql_files().items()}
