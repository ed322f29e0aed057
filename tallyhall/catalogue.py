"""Discover the jobs that can be run by name and resolve their arguments from a settings file."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping
from functools import cache
from typing import Any

from pyspark.sql import DataFrame

from tallyhall import plans, streaming
from tallyhall.settings import parse_settings


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every ``run_`` function in the report and streaming packages, keyed by name without the prefix."""
    registry = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if name.startswith("run_"):
                    registry[name.removeprefix("run_")] = function
    return dict(sorted(registry.items()))


def get_job_arguments(
    job: Callable[..., DataFrame], settings: Mapping[str, Any]
) -> dict[str, Any]:
    """Return the keyword arguments for ``job`` from a parsed settings file, which several jobs may share."""
    known_params = {
        name
        for registered_job in jobs().values()
        for name in inspect.signature(registered_job).parameters
    }
    if unknown_keys := settings.keys() - known_params:
        raise ValueError(f"No job has the settings {sorted(unknown_keys)}.")
    job_params = inspect.signature(job).parameters
    return parse_settings(
        {name: value for name, value in settings.items() if name in job_params}
    )
