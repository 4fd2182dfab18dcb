"""Query discovery and lookup of each query's equivalent SQL."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from snaplake.plans.catalog import queries as catalog
from snaplake.plans.history import queries as history
from snaplake.plans.ingest import queries as ingest
from snaplake.plans.insights import queries as insights
from snaplake.plans.loads import queries as loads
from snaplake.plans.reports import queries as reports
from snaplake.plans.skills import queries as skills
from snaplake.streaming import queries as streaming

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every `queries` module, keyed by name.

    Each takes a SparkSession and a data directory.
    """
    return {
        name: function
        for module in (
            reports,
            history,
            skills,
            loads,
            ingest,
            catalog,
            insights,
            streaming,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function) and inspect.getmodule(function) is module
        if not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the SQL equivalent of a query with default parameters, or `None` if it has none."""
    sql_file = (
        resources.files(inspect.getmodule(query).__package__) / f"{query.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
