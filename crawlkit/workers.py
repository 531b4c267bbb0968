"""Making the package's Python task code available to Spark's Python workers.

Python code that runs inside tasks (``mapInPandas`` and grouped-state functions) is
pickled by value, so workers need no installed copy of the package.
"""

from __future__ import annotations

import sys

_done = False


def ship() -> None:
    """Pickle this package's functions by value when Spark sends them to workers."""
    global _done
    if _done:
        return
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules["crawlkit"])
    _done = True
