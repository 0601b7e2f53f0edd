"""Registry of plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from skyherald.plans import (
    delivery,
    estimates,
    ingest,
    insights,
    loading,
    preferences,
    streams,
    subscriptions,
)

_MODULES = (
    loading,
    subscriptions,
    ingest,
    delivery,
    preferences,
    streams,
    insights,
    estimates,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member) and member.__module__ == module.__name__
    if not name.startswith("_")
}
