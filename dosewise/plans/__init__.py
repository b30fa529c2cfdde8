"""Immunisation plans: DataFrame-to-DataFrame functions over the source tables."""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)
# Plain-SQL statements live beside the code of the query they describe.
_SQL_DIRS = (_HERE, os.path.join(os.path.dirname(_HERE), "streaming"))


def _sql_path(name: str) -> str:
    for d in _SQL_DIRS:
        p = os.path.join(d, f"{name}.sql")
        if os.path.exists(p):
            return p
    raise KeyError(name)


def plain_sql(name: str) -> str:
    """Plain SQL (DuckDB dialect) stating what the query ``name`` returns, at the
    default evaluation date, over the source tables registered under their names."""
    with open(_sql_path(name), encoding="utf-8") as fh:
        text = fh.read()
    # ``{{other}}`` stands for the full text of another statement, used as a subquery.
    return re.sub(r"\{\{(\w+)\}\}", lambda m: plain_sql(m.group(1)), text)


def plain_sql_names() -> list[str]:
    """Names of the published queries that have a statement (helpers start with ``_``)."""
    return sorted(
        f[:-4] for d in _SQL_DIRS for f in os.listdir(d) if f.endswith(".sql") and not f.startswith("_")
    )
