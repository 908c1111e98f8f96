"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.queries import (
    csv_files,
    decisions,
    estimates,
    evaluation,
    explanations,
    history,
    stored_models,
    training,
    uploads,
)

MODULES = (
    history,
    csv_files,
    uploads,
    decisions,
    evaluation,
    estimates,
    stored_models,
    explanations,
    training,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Map each query's name to its function; every public function defined in ``MODULES`` is a query."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
