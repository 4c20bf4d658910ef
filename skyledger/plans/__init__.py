"""End-to-end jobs that run against a directory of the feed's tables.

A plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. It delegates to DataFrame functions
defined alongside it, which take thresholds and output targets as arguments. Plans that write output do so
in a new temporary directory and return the data read back from it.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return all plans in this package, keyed by name."""
    plans = {}
    for module_info in pkgutil.walk_packages(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and _is_plan(function):
                plans[name] = function
    return dict(sorted(plans.items()))


def _is_plan(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return parameters == ["spark", "data_dir"] and not function.__name__.startswith("_")
