"""Job-posting analytics on Apache Spark.

``functions`` holds column expressions, ``operators`` holds DataFrame transformations, ``ml`` fits
models, and ``sources`` handles storage I/O. ``plans`` and ``streaming`` compose these into jobs that
persist their results, and ``queries`` runs any of them against a directory of input tables.
"""

__version__ = "0.1.0"
