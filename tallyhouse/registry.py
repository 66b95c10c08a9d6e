"""Discovery of analyses and jobs by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("plans", "jobs", "streaming", "models")


def discover_analyses(*packages: str) -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions with a `(spark, data_dir, ...)` signature, keyed by name.

    Searches the given packages, or all of `PACKAGES` by default.
    """
    analyses = {}
    for name in packages or PACKAGES:
        package = import_module(f"tallyhouse.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for function in vars(import_module(module_info.name)).values():
                if _is_analysis(function) and function.__module__ == module_info.name:
                    analyses[function.__name__] = function
    return analyses


def _is_analysis(candidate: object) -> bool:
    return (
        inspect.isfunction(candidate)
        and not candidate.__name__.startswith("_")
        and list(inspect.signature(candidate).parameters)[:2] == ["spark", "data_dir"]
    )
