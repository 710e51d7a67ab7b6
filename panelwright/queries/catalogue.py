"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect

from panelwright.queries import (
    coverage,
    identity,
    loads,
    panel,
    point_in_time,
    streams,
    validation,
)

QUERIES = {
    name: query
    for module in (loads, panel, coverage, point_in_time, identity, validation, streams)
    for name, query in vars(module).items()
    if inspect.isfunction(query) and query.__module__ == module.__name__
}
