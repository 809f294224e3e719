"""Turn landed documents into training data for language models.

Each module implements one operator. This package's ``README.md`` gives an overview, and ``queries``
applies the operators to an export. Nothing else in the library imports this package.

All operators follow the same conventions. Null text is treated as empty unless documented
otherwise. Duplicate rows produce duplicate results, and an empty input produces an empty output.
Columns added by an operator overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
