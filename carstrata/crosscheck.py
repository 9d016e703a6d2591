"""DuckDB SQL reference implementations for cross-checking query results on an archive's tables.

The statements are not optimised for scale, which keeps them short enough to review manually. Each is stored next
to its query as ``<function name>.sql`` and may use the views in ``crosscheck_views.sql`` and the aggregate
``rounded_mean(column, decimals)``. The views read from the typed tables, or from the raw JSON and CSV lines
if the statement's first line is ``-- input: lines``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path
from string import Template

_LINES_INPUT_MARKER = "-- input: lines"
_VIEWS_PATH = Path(__file__).with_name("crosscheck_views.sql")


def crosscheck_sql(query: Callable) -> str | None:
    """Return the full reference SQL for a query function, or None if it has no exact expected result."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_views(path.read_text()) if path.exists() else None


def with_views(select_sql: str) -> str:
    """Prepend the shared views to the statement and expand its ``rounded_mean`` calls."""
    feed, specs = (
        ("landed", "loaded_specs")
        if select_sql.startswith(_LINES_INPUT_MARKER)
        else ("feed_records", "vehicle_specs")
    )
    views = Template(_VIEWS_PATH.read_text()).safe_substitute(feed=feed, specs=specs)
    return re.sub(
        r"rounded_mean\((\w+), (\d)\)",
        _rounded_mean,
        f"{views}\nSELECT * FROM (\n{select_sql}\n)",
    )


def _rounded_mean(call: re.Match) -> str:
    """Build SQL for a decimal mean rounded half away from zero. Uses integers as DuckDB divides decimals as doubles."""
    column, decimals = call[1], int(call[2])
    total = f"sum(CAST(CAST({column} AS DECIMAL(27, 9)) * 1000000000 AS HUGEINT))"
    divisor = f"(CAST(count({column}) AS HUGEINT) * {10 ** (9 - decimals)})"
    return f"(CAST(sign({total}) * ((2 * abs({total}) + {divisor}) // (2 * {divisor})) AS DOUBLE) / {10**decimals})"
