"""Registry of jobs by name, with reference SQL queries for some of them."""

import importlib
import pkgutil
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from tamiz import plans, streaming

_PACKAGES = (plans, streaming)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions exported by the batch and streaming modules, keyed by name."""
    jobs = {}
    for package in _PACKAGES:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs |= {
                name: getattr(module, name) for name in getattr(module, "__all__", ())
            }
    return jobs


def reference_queries() -> dict[str, str]:
    """Return the DuckDB queries that reproduce job outputs from the source tables, keyed by job name."""
    return {
        script.name.removesuffix(".sql"): script.read_text(encoding="utf-8")
        for package in _PACKAGES
        for script in sorted(
            (files(package) / "sql").iterdir(), key=lambda script: script.name
        )
    }
