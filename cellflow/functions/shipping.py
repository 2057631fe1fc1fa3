"""Ship Python callbacks to executors without installing this package there.

Functions defined in a module registered here are pickled by value (code
and referenced globals), so ``applyInPandas`` / ``mapInPandas`` callbacks
run on executors whose Python path does not contain the library.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
