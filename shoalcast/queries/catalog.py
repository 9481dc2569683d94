"""Look up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoalcast.queries import (
    drift,
    experiments,
    features,
    feeds,
    layers,
    models,
    predictions,
    steps,
    streams,
)

MODULES = [
    layers,
    feeds,
    features,
    models,
    experiments,
    predictions,
    drift,
    streams,
    steps,
]


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and inspect.getmodule(function) is module
        if not name.startswith("_")
    }
