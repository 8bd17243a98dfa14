"""marketlake: market-data cleaning, features, risk models and forecasts as Spark jobs.

Every operator is a function from DataFrames to DataFrames, keyed by instrument, so one
job covers a whole universe of symbols, pairs or underlyings.
"""

import sys

from pyspark import cloudpickle

# Grouped pandas functions defined here travel to the Python workers by value, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
