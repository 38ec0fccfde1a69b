"""Registry of named queries and jobs: public functions whose first parameters are ``spark`` and ``data_dir``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quarterbook.jobs import (
    answers,
    consolidate,
    exports,
    loads,
    maintenance,
    stages,
    summarize,
)
from quarterbook.plans import analytics, ingestion, modelling, quality, serving
from quarterbook.streaming import ledger, registry, requests, statements

_QUERY_MODULES = (
    *(stages, consolidate, summarize, exports, loads, answers, maintenance),
    *(ingestion, quality, analytics, serving, modelling),
    *(ledger, statements, registry, requests),
)


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
