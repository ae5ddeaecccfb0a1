"""Helpers for the few Python functions that run inside Spark tasks."""

import sys
from collections.abc import Callable

from pyspark import cloudpickle

# Maximum number of rows that a single call to such a function should hold in memory.
TASK_ROWS = 500_000


def runs_in_tasks(function: Callable) -> Callable:
    """Register the function's module for pickling by value, so executors don't need this package."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
