"""Text corpus preprocessing for language model training.

Operators take and return DataFrames; `reports` applies each one to a directory of tables. Nothing
else in footfall depends on this package.

Every operator processes texts of any length without truncation, treats null text as empty, and
returns an empty result for empty input. Temporary columns never collide with input columns; an
output column replaces any existing column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
