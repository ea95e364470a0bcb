"""Operators that prepare text, page and embedding tables as training data.

Nothing else in the library imports this package. Tasks carry its functions
with them, so executors need its dependencies but no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
