"""Shipping Python task code to executors."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Serialise a module's functions by value when they run inside tasks.

    Executors then need only PySpark, not an installed copy of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
