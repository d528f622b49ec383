"""Operators for preparing language-model training text.

Functions that run inside tasks are sent to the workers by value, so an executor needs only the
libraries they use (numpy, pyarrow and the tokenizer packages), not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
