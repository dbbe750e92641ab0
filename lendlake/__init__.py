"""lendlake: loan-application ingestion, profiling, feature and model jobs on Spark.

The package turns wide, messy applicant tables and their credit histories into
checked, typed, model-ready tables.  Every job is a plain function from
DataFrames to DataFrames (or from a session and a data folder to a DataFrame),
so Catalyst plans the whole job and the work runs on the executors.

Subpackages:

* ``functions`` - column expressions shared by the jobs (missing values, kinds,
  CSV field splitting, type conformance).
* ``sources``   - reading source tables, parsing delivered CSV lines, and the
  layered table store (staging / clean / features).
* ``operators`` - profiling, checks, schema discovery, features, metrics,
  models and explanations.
* ``plans``     - the named jobs, each taking ``(spark, data_dir)``.
* ``streaming`` - restartable Structured Streaming loads and summaries.
"""

__version__ = "0.1.0"
