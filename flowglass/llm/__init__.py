"""Text corpus preprocessing for language model training: deduplication, filtering, redaction and tokenization.

Unless documented otherwise, every operator in this package follows these conventions:

- Null text is treated as an empty string, and text is never truncated.
- An empty input produces an empty result with the usual schema.
- Per-document results have one row per input row, even with duplicate rows, duplicate ids or null ids.
- Unrelated columns are never read. An output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
