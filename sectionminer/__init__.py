"""Mine the section headings of a multilingual encyclopedia with PySpark.

The package is layered, and each layer depends only on those before it:

- ``functions``: column expressions for headings, tokens and dump records.
- ``sources``: readers and writers for dumps, tables, basket files and results.
- ``operators`` and ``learning``: DataFrame transformations and trained models.
- ``plans`` and ``streaming``: batch and streaming jobs that store their results.
- ``queries``: every job wired to a directory of Parquet tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
