"""Jobs: ingest, staging views, marts, serving queries, reports and checks.

Builders take and return DataFrames and stay lazy, so Catalyst sees a whole
job at once and prunes what a result does not use.  Job functions take a
SparkSession and the folder of landed tables, and write tables where the job
owns them.
"""
