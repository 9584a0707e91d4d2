"""Housing-market analytics on Spark: from wide monthly downloads to marts, checks and models."""

import sys

from pyspark import cloudpickle

from hearthline.settings import Settings

# Pickle the NumPy helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Settings"]
