"""Text corpus preparation for language model training: cleaning, deduplication, search and data mixing.

Nothing else in the library depends on this subpackage. Operators that return their input rows preserve all
input columns regardless of name; an added column overwrites any existing column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so its code ships with tasks and executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
