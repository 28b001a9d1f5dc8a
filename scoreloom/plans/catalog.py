"""Look up queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame, SparkSession

from scoreloom.plans.boards import queries as boards
from scoreloom.plans.estimates import queries as estimates
from scoreloom.plans.jobs import queries as jobs
from scoreloom.plans.lateness import queries as lateness
from scoreloom.plans.lines import queries as lines
from scoreloom.plans.merges import queries as merges
from scoreloom.plans.panes import queries as panes
from scoreloom.plans.streams import queries as streams
from scoreloom.plans.totals import queries as totals

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    jobs,
    lines,
    totals,
    merges,
    lateness,
    panes,
    streams,
    boards,
    estimates,
)
_SHARED_SQL_DIR = files("scoreloom.plans") / "shared_sql"


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_reference_sql() -> dict[str, str]:
    """Load the DuckDB SQL for deterministic queries, which reads views named after the tables.

    The SQL implements each definition row by row and is not meant to scale. Tests compare query
    results against it. ``$name`` in a file expands to the contents of ``shared_sql/name.sql``.
    """
    sql_files = {
        name: files(query.__module__) / f"{name}.sql"
        for name, query in get_all_queries().items()
    }
    return {
        name: _expand_sql_template(file.read_text())
        for name, file in sql_files.items()
        if file.is_file()
    }


def _expand_sql_template(sql: str) -> str:
    template = Template(sql)
    fragment_files = {
        name: _SHARED_SQL_DIR / f"{name}.sql" for name in template.get_identifiers()
    }
    return template.substitute(
        {
            name: _expand_sql_template(file.read_text())
            for name, file in fragment_files.items()
        }
    )
