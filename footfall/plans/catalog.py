"""Report discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import (
    estimates,
    features,
    journeys,
    landing,
    logs,
    mart,
    matrix,
    metrics,
    models,
    privacy,
    quality,
    ratings,
    relevance,
    shop,
    streams,
)

Report = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ratings,
    logs,
    relevance,
    mart,
    landing,
    metrics,
    matrix,
    features,
    quality,
    journeys,
    shop,
    streams,
    estimates,
    models,
    privacy,
)


def discover_reports() -> dict[str, Report]:
    """Return the report modules' public functions that take `spark` and `data_dir`, by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def get_report_sql(report: Report) -> str | None:
    """Return the report's reference SQL query, or None if it has none."""
    return getattr(inspect.getmodule(report), f"{report.__name__.upper()}_SQL", None)
