"""Registry of the jobs, audits, reports and models that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

PACKAGES = ("plans", "quality", "reports", "models", "streaming")


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"]


@cache
def queries() -> dict[str, Callable[..., DataFrame]]:
    """Every function of the `PACKAGES` that needs just a session and the folder of extracts, by its name."""
    registry = {}
    for package in (importlib.import_module(f"popstrata.{name}") for name in PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            registry |= {
                name: f
                for name, f in functions
                if f.__module__ == module_info.name and _is_query(f)
            }
    return registry
