"""LLM training data preparation: filtering, deduplication, redaction, mixing and packing.

Nothing else in the library depends on this package. Functions that run on executors are pickled
by value, so executors need numpy, pyarrow and the tokenizer libraries, but not ledgerflow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
