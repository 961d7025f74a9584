"""Predefined queries. Each builds a DataFrame from a session and a directory of Parquet tables or other ``Sources``.

Queries that run a job use a scratch store and never write to their input. Where a query has a SQL equivalent,
it is defined next to the query as ``<NAME>_SQL``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from scorewright.plans import (
    backfills,
    breakdowns,
    extracts,
    history,
    models,
    quality,
    refreshes,
    reliability,
    replay,
    scores,
    standings,
    trends,
)

_QUERY_MODULES = (
    extracts,
    scores,
    replay,
    refreshes,
    backfills,
    history,
    standings,
    reliability,
    trends,
    breakdowns,
    quality,
    models,
)

# Register every public function defined in these modules as a query.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
