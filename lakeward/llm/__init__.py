"""Operators that turn a web-scale text corpus into language-model training data.

Each module holds one operator over a DataFrame plus the report that applies
it to a folder of tables. Functions that run on executors are pickled by
value, so a cluster needs numpy, pandas and pyarrow there but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
