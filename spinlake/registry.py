"""The ready-made queries by name, and the SQL that states what each exact one returns."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "warehouse",
    "quality",
    "recommend",
    "analytics",
    "discovery",
    "predict",
    "streaming",
    "plans",
)


def discover_queries() -> dict[str, Query]:
    """The public functions of every area's ``queries`` module. Each takes a session and a data folder."""
    modules = [import_module(f"spinlake.{area}.queries") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql(query: Query) -> str | None:
    """A DuckDB statement over the data folder's tables that gives the query's rows, if they can be stated exactly.

    It is the file ``sql/NAME.sql`` beside the query, preceded by the relations from ``spinlake/sql`` that it reads.
    """
    package = query.__module__.rpartition(".")[0]
    if (
        not package
        or not (
            file := resources.files(package) / "sql" / f"{query.__name__}.sql"
        ).is_file()
    ):
        return None
    relations: dict[str, str] = {}

    def include_relations_of(sql: str) -> str:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            shared = resources.files("spinlake") / "sql" / f"{name}.sql"
            if name not in relations and shared.is_file():
                relations[name] = include_relations_of(shared.read_text("utf-8"))
        return sql

    statement = include_relations_of(file.read_text("utf-8"))
    if not relations:
        return statement
    preamble = ",\n".join(f"{name} AS (\n{sql})" for name, sql in relations.items())
    return f"WITH {preamble}\nSELECT * FROM (\n{statement})"
