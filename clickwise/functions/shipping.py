"""Make the package's Python functions usable on executors without installing it.

Pandas state functions are pickled by value (code and referenced helpers),
so executors need only PySpark, pandas and pyarrow.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value() -> None:
    cloudpickle.register_pickle_by_value(sys.modules["clickwise"])
