"""Text corpus preparation for language model training: filter, deduplicate, mix and pack.

All operators handle edge cases the same way:

* They read only the specified columns, so other columns may have any name.
* Rows with a null id cannot be referenced in the output and are dropped.
* Rows with the same id are copies of one document. Each operator documents how it returns them.
  When one representative is needed, the row with the longest text is chosen deterministically.
* Null text is treated as an empty string, and text is never truncated.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
