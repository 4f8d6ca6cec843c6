"""Reference implementations of the queries in DuckDB SQL, used by tests to verify the Spark jobs.

Each query's SQL file is named after it and lives in its package's ``duckdb`` directory. The SQL
favours simplicity over scalability and shares no code with the jobs. It expects each input table
to be registered as a view of the same name.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

# Shared CTEs for the staged, clean and fact trips, and the zones.
_LAYERS_SQL_PATH = Path(__file__).parent / "warehouse" / "duckdb" / "trip_layers.sql"


def get_duckdb_sql(query: Callable) -> str | None:
    """Return the full reference SQL for a query function, or None if its result can't be expressed in SQL."""
    path = Path(inspect.getfile(query)).parent / "duckdb" / f"{query.__name__}.sql"
    return prepend_layer_definitions(path.read_text()) if path.exists() else None


def prepend_layer_definitions(statement: str) -> str:
    """Prepend the shared CTEs to the statement if it references any of them."""
    layers_sql = _LAYERS_SQL_PATH.read_text()
    cte_names = re.findall(r"(\w+)(?: \([\w, ]+\))? AS NOT MATERIALIZED", layers_sql)
    return (
        f"{layers_sql}SELECT * FROM (\n{statement})"
        if set(cte_names) & set(re.findall(r"\w+", statement))
        else statement
    )
