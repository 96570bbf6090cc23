"""Operators that turn crawled pages and documents into language-model training data.

Each module holds one operator as a DataFrame transformation, and the job that applies it to a
folder of tables. Functions that run inside tasks travel to the executors by value, so these need
numpy, pyarrow and the libraries that a module imports, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
