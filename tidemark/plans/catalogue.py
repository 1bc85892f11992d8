"""Registry of the predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tidemark.plans import (
    analytics,
    history,
    ingestion,
    maintenance,
    monitoring,
    predictions,
    reports,
    requests,
    streams,
)

MODULES = (
    reports,
    history,
    requests,
    ingestion,
    monitoring,
    maintenance,
    analytics,
    predictions,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and inspect.signature(function).return_annotation is DataFrame
}
