"""Registry of queries and their DuckDB reference SQL, keyed by name."""

from inspect import getmodule, isfunction

from tickwarden.queries import (
    audits,
    bronze,
    detectors,
    feeds,
    gold,
    learned,
    message_lake,
    metrics,
    reports,
    silver,
    streams,
    upkeep,
)

_MODULES = (
    bronze,
    silver,
    gold,
    reports,
    metrics,
    detectors,
    feeds,
    audits,
    streams,
    message_lake,
    upkeep,
    learned,
)

QUERIES = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
QUERY_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(getmodule(query), f"{name.upper()}_SQL", None))
}
