"""Corpus operators for language-model training data.

Each module holds one operator over a DataFrame of documents, pages or
vectors.  ``queries`` applies them to a folder of tables.  Nothing else in the
library imports this subpackage.

Functions that run in tasks are shipped by value, so executors need numpy,
pyarrow and the tokenizer libraries but not this package.
"""

import importlib
import sys

from pyspark import cloudpickle

for _name in ("words", "pieces"):
    importlib.import_module(f"{__name__}.{_name}")
cloudpickle.register_pickle_by_value(sys.modules[__name__])
