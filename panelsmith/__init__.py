"""Build a validated star-schema warehouse from messy daily panel data with Spark."""

import sys

from pyspark import cloudpickle

from panelsmith.session import build_session

__version__ = "0.1.0"
__all__ = ["build_session"]

# Pickle by value so Python tasks ship with their code and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
