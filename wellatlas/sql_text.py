"""Load the DuckDB SQL reference implementations used to cross-check the results of most jobs.

The statements are stored in the ``sql`` directories next to the jobs. They read input tables by
name, assume the UTC time zone, and can include another statement as a subquery with ``{{name}}``.
"""

import re
from importlib import resources

_PACKAGES = ("wellatlas.jobs", "wellatlas.streaming")
_SUBQUERY = re.compile(r"\{\{(\w+)\}\}")


def load_statements() -> dict[str, str]:
    """Return the contents of every ``.sql`` file, keyed by file name without the extension."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    }


def expand_subqueries(sql: str) -> str:
    """Recursively replace ``{{name}}`` placeholders with the corresponding subqueries."""
    statements = load_statements()
    while _SUBQUERY.search(sql):
        sql = _SUBQUERY.sub(lambda match: f"(\n{statements[match[1]]}\n)", sql)
    return sql


def load_sql(name: str) -> str:
    """Return the named statement with its subqueries expanded."""
    return expand_subqueries(load_statements()[name])
