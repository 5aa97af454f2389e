"""millpond: Spark-native jobs for order, machine-sensor and exam data.

The package is a library of functions from DataFrames to DataFrames (and from
Columns to Columns).  Every job declares its plan with the DataFrame API so that
Catalyst prunes columns, pushes filters into the Parquet scan and picks join
strategies; Python only runs on small summary rows.

Layout
------
``sources``    reading and writing tables, CSV files and JDBC relations
``functions``  Column-level helpers: text clean-up, parsing, canonical labels,
               surrogate keys, probability tails
``operators``  table operators: relational helpers, cleaning, profiling,
               ordered-series windows, anomaly rules, statistics, data quality
               and warehouse modelling
``plans``      the named jobs that read the raw tables and return one result
``streaming``  Structured Streaming versions of the landing and alert jobs
"""

__version__ = "0.1.0"
