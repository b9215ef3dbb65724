"""PySpark jobs for road-accident enrichment and bank-customer analysis over messy CSV deliveries."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
