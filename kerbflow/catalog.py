"""Registry of built-in queries, for use from the CLI and notebooks."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.explore import queries as explore
from kerbflow.plans.lake import queries as lake
from kerbflow.plans.models import queries as models
from kerbflow.plans.movement import queries as movement
from kerbflow.plans.places import queries as places
from kerbflow.plans.quality import queries as quality
from kerbflow.plans.reports import queries as reports
from kerbflow.plans.upkeep import queries as upkeep
from kerbflow.plans.warehouse import queries as warehouse
from kerbflow.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    lake,
    warehouse,
    streaming,
    explore,
    quality,
    upkeep,
    reports,
    movement,
    places,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return all public query functions by name. Each takes a session and a data directory."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
