"""Look up named queries and their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame

from arrivalcast.queries import (
    daily,
    deliveries,
    forecasts,
    history,
    planning,
    registrations,
    steps,
    streams,
)

_MODULES = (
    daily,
    deliveries,
    registrations,
    history,
    forecasts,
    planning,
    streams,
    steps,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: value
        for module in _MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the reference SQL for ``query`` with its default settings, or None if it has none."""
    module = f"{query.__module__}_sql"
    return (
        getattr(import_module(module), query.__name__.upper(), None)
        if find_spec(module)
        else None
    )
