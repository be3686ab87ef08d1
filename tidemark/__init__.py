"""tidemark: move relational databases into analytic tables and keep them current.

The library is a set of Spark DataFrame jobs:

* ``operators`` hold the transformations (DataFrame in, DataFrame out):
  change capture and replay, data audits, constraint checks, type
  conversion, partition routing, catalog normalisation, name/type/expression
  translation and effort estimation.
* ``sources`` read source tables, dictionary snapshots and JDBC sources.
* ``functions`` hold reusable column expressions (name folding, encoding
  tests, type rules, expression rewrites).
* ``plans`` compose operators into runnable jobs over a folder of tables,
  including the jobs that write versioned targets and checkpoints.
* ``streaming`` runs change capture and catch-up as Structured Streaming jobs.
"""

__version__ = "0.1.0"
