"""Every job and analysis as a function that takes a session and an input folder and returns a DataFrame.

Queries write any tables or models to a new folder in the shared scratch space, so they act as dry
runs of the production jobs: they run the same code without modifying existing data.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flatscope.queries import audits, enrichment, loads, models, reports, scans


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (
            scans,
            loads,
            enrichment,
            audits,
            reports,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
