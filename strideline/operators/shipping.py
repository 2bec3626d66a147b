"""Sending library code with tasks, so executors need not have the package installed."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(*module_names: str) -> None:
    """Pickle the named modules' functions by value when Spark sends Python tasks."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
