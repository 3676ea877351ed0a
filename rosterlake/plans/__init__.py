"""Batch jobs that write data: ingest, load, replay and publish.

Each module defines its job as a function of DataFrames and a `Warehouse`, plus `(spark, source)`
entry points that run it on a folder of tables and return the stored result. These leave `source`
untouched and write to `target`, which defaults to a new path in the cluster's shared folder.
"""
