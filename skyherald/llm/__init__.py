"""Text corpus preprocessing for language model training. Nothing else in the library depends on this.

Operators take DataFrames and input column names. Operators that annotate rows preserve all input
columns, but overwrite any that share a name with an output column. Unless documented otherwise,
null text is treated as an empty string, duplicate rows are preserved and empty input produces
empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
