"""Text corpus preprocessing for language-model training: deduplication, filters and tokenizers.

Every operator takes a DataFrame of documents with an integer `doc_id` and a string `text`.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage's functions by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
