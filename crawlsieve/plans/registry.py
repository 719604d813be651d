"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from crawlsieve.plans import (
    archives,
    coverage,
    duplicates,
    estimates,
    export_contents,
    index,
    links,
    lists,
    stored_exports,
    streams,
)

_QUERY_MODULES = (
    lists,
    export_contents,
    stored_exports,
    index,
    coverage,
    duplicates,
    archives,
    links,
    estimates,
    streams,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
