"""tributary: Spark jobs for a stream-and-learning workload.

Topic records, tailed logs and database rows are decoded, routed and counted; text,
categorical and vector features feed MLlib models that are trained in batch and applied
to streams; and a Chinese document tree is cleaned, converted, segmented and counted.
Jobs live in ``tributary.plans``; the pieces they are built from live in ``functions``,
``sources``, ``operators``, ``models``, ``streaming`` and ``sinks``.
"""

import sys


def _ship_code_with_tasks() -> None:
    # Functions of this package used in pandas UDFs, mapInPandas and data sources are
    # pickled by value, so executors run them without the package being installed.
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
