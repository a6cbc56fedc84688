"""Registry of all reports by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from callweave.plans import (
    estimates,
    graph,
    models,
    records,
    scores,
    streams,
    structure,
    triangles,
    upkeep,
)
from callweave.plans.inputs import Source

Report = Callable[[SparkSession, Source], DataFrame]


def discover_reports(*modules: ModuleType) -> dict[str, Report]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


REPORTS = discover_reports(
    records, scores, graph, triangles, structure, estimates, models, upkeep, streams
)
