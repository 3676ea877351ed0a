"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with at least `doc_id` (an integer) and `text`. Unless documented
otherwise, null text is treated as empty, each input row gets its own result (including duplicate
rows and null ids), empty input produces empty output, and added columns overwrite input columns
of the same name. Texts are always processed whole, so task memory scales with the longest text
in the task rather than with corpus size.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
