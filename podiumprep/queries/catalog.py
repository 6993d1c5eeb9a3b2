"""Look up queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from podiumprep.queries import (
    audits,
    distributions,
    estimates,
    etl,
    files,
    imputation,
    insights,
    matching,
    predictions,
    rankings,
    repair,
    selection,
    summaries,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    etl,
    files,
    imputation,
    repair,
    selection,
    summaries,
    distributions,
    estimates,
    audits,
    matching,
    rankings,
    insights,
    predictions,
)

_SQL_DIR = resources.files(__package__) / "sql"
_USES_PATTERN = re.compile(r"-- uses: (.*)")
_INCLUDE_PATTERN = re.compile(r"-- include: (\w+)")


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load and expand the DuckDB statement in ``sql/<name>.sql`` to run on the input tables."""
    return expand_sql(_read(name))


def expand_sql(statement: str) -> str:
    """Expand the comment directives that reference other SQL files.

    ``-- uses: a b`` adds those files as CTEs. ``-- include: a`` inlines a file with all of its
    dependencies, so that it reads any input tables the enclosing statement has redefined.
    """
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in " ".join(_USES_PATTERN.findall(sql)).split():
            collect_ctes(_read(name))
            ctes.setdefault(name, _read(name))

    collect_ctes(statement)
    body = _INCLUDE_PATTERN.sub(lambda match: load_sql(match[1]), statement)
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{body})" if ctes else body


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
