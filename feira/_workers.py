"""Shipping task-side Python helpers to executors.

The few Python functions that run inside Spark tasks (the HTML tree walk, the JSON decoder,
per-group model fitting) are pickled by value, so executors need no installed copy of this
package; only pyarrow, pandas and numpy, which PySpark's Arrow path needs anyway.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
