"""Catalog of predefined queries, keyed by name and ordered by pipeline stage."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from flowsentry.queries import (
    cleaning,
    features,
    metrics,
    scoring,
    splitting,
    storage,
    training,
)


def _collect_public_functions(
    *modules: ModuleType,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` by name, excluding imported functions."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and not name.startswith("_")
    }


QUERIES = _collect_public_functions(
    storage, cleaning, splitting, features, training, scoring, metrics
)
