"""Ship task-side Python code with the job.

Functions that run inside Python workers (``mapInPandas`` bodies, pandas
UDFs) are pickled by value, so executors need no installed copy of this
package: the code travels with each task.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to workers."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
