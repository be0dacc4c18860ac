"""geolake: Spark jobs that turn partitioned map-feature releases into regional tables.

The package selects features by bounding box, writes compressed Parquet extracts,
loads them into stamped catalog tables, inspects object-store listings to discover
and evolve table schemas, and answers reporting queries over the loaded data.
Every job is a function from DataFrames (or paths) to DataFrames; Spark plans and
runs the work, so the same code serves a laptop and a large cluster.
"""

import sys

from pyspark import cloudpickle

# Python UDFs defined in this package are shipped to executors by value, so the
# workers need not have the package installed or on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["model", "session"]
