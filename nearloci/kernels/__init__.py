"""NumPy kernels that Spark tasks run on Arrow batches for per-base and per-residue computation.

Each kernel processes a single batch. Spark handles partitioning, shuffles, joins and aggregation.
"""

from pyspark import cloudpickle

import nearloci

# Pickle task code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(nearloci)
