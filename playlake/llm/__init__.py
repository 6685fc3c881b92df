"""Operators that prepare text for language-model training.

Tasks carry the code of this subpackage with them, so the executors need the libraries
it uses, but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
