"""Registry of report functions, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meritline.plans import (
    accounts,
    audits,
    credits,
    estimates,
    experts,
    inbox,
    networks,
    predictions,
    profiles,
    rollups,
    topics,
    trends,
)

_REPORT_MODULES = (
    inbox,
    credits,
    rollups,
    topics,
    accounts,
    profiles,
    audits,
    experts,
    trends,
    networks,
    estimates,
    predictions,
)

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _REPORT_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
