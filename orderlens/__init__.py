"""orderlens: Spark-native analytics for online marketplace orders.

The package is a set of plain functions from DataFrames to DataFrames:

* ``orderlens.sources``   declared table schemas, catalog loading, CSV reports, topic I/O
* ``orderlens.functions`` reusable column expressions (score and date parsing, exact rounding)
* ``orderlens.operators`` profiling, cleaning and shared relational building blocks
* ``orderlens.plans``     business reports and the order-level feature table
* ``orderlens.models``    satisfaction classifiers with MLlib, their evaluation and diagnostics
* ``orderlens.streaming`` decoding, archiving and aggregating the live order topic
* ``orderlens.jobs``      one ``(spark, tables_dir)`` entry point per named query
"""

__version__ = "0.1.0"
