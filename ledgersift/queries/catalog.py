"""Discovery of the built-in queries and the reference SQL that defines their expected results."""

from __future__ import annotations

import importlib
import pkgutil
from pathlib import Path
from string import Template

from ledgersift import queries

_SQL_FILES = {path.stem: path for path in Path(queries.__file__).parent.glob("*/*.sql")}


def get_all_queries() -> dict[str, queries.Query]:
    """Return all built-in queries, keyed by name."""
    packages = [
        info.name
        for info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
        if info.ispkg
    ]
    members = [
        member
        for package in packages
        for member in vars(importlib.import_module(package)).values()
    ]
    return {
        member.__name__: member
        for member in members
        if getattr(member, "is_query", False)
    }


def has_sql(name: str) -> bool:
    """Return whether a query has reference SQL. Approximations and model scores cannot be reproduced in SQL."""
    return name in _SQL_FILES


def get_sql(name: str) -> str:
    """Return the DuckDB SQL that a query is tested against. It reads views named after the input tables.

    In the ``.sql`` files, ``$other`` expands to ``other.sql`` as a subquery. ``transactions`` refers to the
    transaction log, unless a file redefines it for the subqueries it includes.
    """
    return f"WITH transactions AS {_render_subquery('logged_transactions')}\nSELECT * FROM {_render_subquery(name)}"


def _render_subquery(name: str) -> str:
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return f"(\n{template.substitute({ref: _render_subquery(ref) for ref in template.get_identifiers()})})"
