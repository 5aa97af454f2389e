"""Named jobs: each reads the raw tables of a data folder and returns one DataFrame.

Every job is a function ``job(spark, data_dir, **params)``.  Where a job's
result can be stated in SQL, the SQL sits next to it as a module constant named
for what it computes; the test suite runs it on DuckDB over the same tables and
compares.
"""
