"""Text preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, each
row is a separate document, even if its id is null or duplicated; null text is treated as empty;
other columns are ignored regardless of name; and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

from stallwise import errors

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
