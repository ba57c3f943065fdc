"""Predefined queries. Each takes a SparkSession and a folder of Parquet tables, and returns a DataFrame.

A query that runs a job writes the job's output to the application's scratch folder. To keep that output,
call the job in :mod:`fundtide.jobs` or :mod:`fundtide.streaming`, or use the command line.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fundtide.queries import (
    audits,
    datasets,
    features,
    ingestion,
    models,
    panels,
    reports,
    streams,
    universe,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: member
        for module in (
            ingestion,
            panels,
            universe,
            features,
            datasets,
            reports,
            audits,
            streams,
            models,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
