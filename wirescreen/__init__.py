"""wirescreen: wire-payment validation, fraud screening and reporting on Apache Spark.

Every public job is a function from DataFrames (or a data folder) to a DataFrame,
built from Spark SQL expressions so that Catalyst can push filters into the scan,
prune columns and keep the work inside whole-stage code generation.  The same
transforms serve batch jobs and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
