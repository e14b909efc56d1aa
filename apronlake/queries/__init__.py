"""Predefined queries: functions that take a session and a dataset folder and return a DataFrame.

Queries apply the library's operators and jobs to the tables of a ``Dataset``. Any output goes to
a new folder under ``spark.checkpoint.dir`` that exists for the application's lifetime. Streaming
queries also take a ``work_dir`` and resume from their checkpoint when it is reused.

Each query that can be expressed in SQL has a DuckDB statement of the same name alongside it. Tests
compare the query's result against this independent reference implementation.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Discover all query functions and return them keyed by name."""
    modules = [
        import_module(module_info.name)
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_definition(name: str) -> str | None:
    """Load the SQL for ``name``, if any, recursively expanding each ``${other}`` as a subquery."""
    for file in Path(__file__).parent.glob(f"*/{name}.sql"):
        sql = file.read_text(encoding="utf-8")
        return re.sub(
            r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
        )
    return None
