"""Prepare text corpora for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Those that
return documents pass all other columns through; output columns overwrite input columns of the same
name. Operators that compare documents scan their input several times, so materialize it first.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
