"""Discover the available queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from newsloom.plans import (
    estimates,
    items,
    landing,
    loads,
    models,
    quality,
    reports,
    streams,
    text,
    trends,
    upkeep,
)

QUERY_MODULES = (
    landing,
    loads,
    upkeep,
    quality,
    reports,
    text,
    items,
    trends,
    estimates,
    models,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Map names to the public query functions whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
