"""Built-in jobs for daily health reports, composed from the operators and presets.

Every job takes a SparkSession and a directory of ``<table>.parquet`` inputs, and returns a DataFrame.
Jobs that write files also take ``output_dir``; if it is omitted, they write to a new directory under
``spark.checkpoint.dir`` and log its path.

All jobs follow these conventions. NaN is treated as null. String comparisons are case- and
whitespace-sensitive. ``row_no`` is a row's position in its input batch, and the *first* row for a key
is the one with the lowest ``row_no``. *National* rows are those whose code does not denote an aggregate
of other locations, including rows with a null code.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in this package, keyed by name."""
    module_names = [
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.name != "inputs"
    ]
    return discover_jobs(
        *[importlib.import_module(f"{__name__}.{name}") for name in module_names]
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find the modules' public functions that take ``(spark, data_dir, ...)`` and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function, eval_str=True).return_annotation is DataFrame
    }
