"""Runnable jobs: ``job(spark, data_root, ...) -> DataFrame``.

A job reads the tables it needs from ``data_root`` (one ``<table>.parquet``
dataset per table) with their declared schemas, applies operators, and returns
the result as a lazy DataFrame.  Jobs whose purpose includes writing an output
table write it under :func:`duesbook.workspace.output_root`.
"""
