"""Cash-flow features and outflow forecasts for bank accounts, on Spark.

``plans`` contains the jobs that run on a directory of tables. They are built from ``operators``
(DataFrame in, DataFrame out), ``models``, ``incremental`` and ``streaming``, which read and write
through ``sources`` and share the column expressions in ``functions``.
"""

__version__ = "0.2.0"
