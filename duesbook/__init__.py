"""duesbook: membership-ledger analytics on Spark.

Members, dues, penalties and expenses are kept in Parquet tables; every report,
integrity check, account job and stream in this package is a DataFrame
transformation, so Catalyst plans it and the cluster runs it.

Subpackages:

* ``sources``   -- table schemas, typed readers, request-log parsing, JSON/JDBC I/O.
* ``functions`` -- column expressions: text cleansing, normalization, collation.
* ``operators`` -- DataFrame -> DataFrame building blocks (reports, checks, changes,
  account rules, sketches, models).
* ``plans``     -- runnable jobs ``job(spark, data_root, ...)`` that read the tables,
  apply operators and, where the job has an output, write it.
* ``streaming`` -- Structured Streaming jobs over the request log and ledgers.
"""

__version__ = "0.1.0"
