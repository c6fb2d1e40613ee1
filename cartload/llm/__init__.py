"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing.

Every operator takes a DataFrame of *documents*, with the columns ``doc_id`` and ``text``. Unless
its docstring says otherwise:

* *words* are delimited by ASCII whitespace (space, and tab through carriage return);
* null text is treated as empty, and long texts are never truncated;
* null or duplicate ``doc_id`` values are passed through like any other;
* extra columns are left unchanged, regardless of their names;
* empty input produces empty output.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the library doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
