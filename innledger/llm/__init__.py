"""Text preprocessing for language models: filtering, deduplication, search and tokenization.

Task code is pickled by value, so executors need NumPy, Arrow and ``regex`` but do not need this
package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
