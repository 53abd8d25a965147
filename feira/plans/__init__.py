"""The commerce jobs.

Each module holds pure plan functions (DataFrames in, DataFrame out) and, at the bottom, job
functions ``*_job(spark, tables_dir)`` that read the raw tables of a table folder and return the
result of one job.
"""
