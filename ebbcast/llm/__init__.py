"""Text corpus preparation for language-model training.

Every operator takes DataFrames and selects only the columns it needs, so extra input columns never
collide with its own. ``jobs`` runs each operator on a directory of tables. The rest of the library
does not depend on this package.
"""

from pyspark import cloudpickle

import ebbcast

# Pickle task code by value, so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(ebbcast)
