"""Column-level helpers; each returns a ``pyspark.sql.Column``."""
