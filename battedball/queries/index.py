"""Registry for looking up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from battedball.queries import (
    analysis,
    explanations,
    history,
    ingestion,
    model_inputs,
    modelling,
    preparation,
    steps,
    streams,
)

_TOPIC_MODULES = (
    ingestion,
    preparation,
    steps,
    analysis,
    model_inputs,
    modelling,
    explanations,
    history,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in _TOPIC_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
