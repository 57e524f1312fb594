"""Forecourt: Apache Spark pipelines that turn scraped used-car adverts into analysis-ready tables."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run inside tasks by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
