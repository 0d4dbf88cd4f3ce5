"""Entry points that run each job from the input tables, as functions of ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``. Each call is self-contained and writes
any output to a new scratch directory. To persist tables and models between jobs, pass a warehouse
directory to the functions in ``hireloom.plans``, or use the CLI.

The ``sql`` directory has DuckDB reference queries for many results, which tests compare against.
"""
