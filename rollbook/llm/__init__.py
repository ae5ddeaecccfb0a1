"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and handle edge cases
consistently:

- Null text is treated as empty, and text is never truncated.
- Documents are keyed by id and text (see ``documents.document_key``), so rows with null or
  reused ids remain distinguishable, and duplicate rows get the same result.
- Extra columns never affect the result, regardless of their names.
- Empty input gives empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
