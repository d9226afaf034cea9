"""Spark jobs. Each takes a session and a directory of input tables, and returns a DataFrame.

Jobs that apply a saved model also require its ``model_dir``. All other arguments are optional
keyword arguments. Jobs that write output accept an ``output_dir`` or a ``model_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``.

Where a job can be expressed in plain SQL, the adjacent ``*_sql`` module holds a DuckDB reference
query. The tests compare the job's output against that query.
"""
