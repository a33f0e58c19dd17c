"""comanda: order analytics for a food-delivery business, built on Spark.

The package turns raw order, user, restaurant and status-feed extracts into a
clean raw layer, a checked star schema and business reports (average ticket,
top restaurants, churn, revenue KPIs and many more), all as lazy Spark
DataFrame plans that scale with the cluster.

Layout:

* ``comanda.sources``   - reading and writing the raw inputs and tables.
* ``comanda.functions`` - column expressions shared by every job (validity,
  money, time parsing, text folding, report formatting).
* ``comanda.operators`` - DataFrame-to-DataFrame building blocks (cleaning,
  dimensional model, key checks, joins, ranking, sketches, graph, statistics).
* ``comanda.plans``     - complete jobs and reports that take a source folder.
* ``comanda.streaming`` - Structured Streaming jobs over the same inputs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's Python functions (pandas UDFs, per-partition scans) to
# executors by value, so workers need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
