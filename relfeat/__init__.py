"""relfeat: relational feature engineering on Spark.

Turns a parent table and its one-to-many history tables (loan applications
with their bureau credits, earlier applications and monthly histories) into a
model-ready table with one row per entity, using built-in DataFrame operations
so that every step partitions, shuffles and spills like any other Spark job.

Subpackages:

* ``sources``   CSV and Parquet readers, line counts, leading-fraction cuts,
                schema-checked ingest with quarantine.
* ``operators`` generic DataFrame -> DataFrame building blocks: column
                selection, one-hot and first-appearance encoding, rollups,
                left joins with suffixes, type narrowing, profiles.
* ``functions`` column expressions shared by the operators.
* ``plans``     the credit-risk jobs built from the operators (rollups,
                feature matrix, denormalised joins, reports, model).
* ``streaming`` Structured Streaming versions of the rollups and the ingest.
"""

__version__ = "0.1.0"
