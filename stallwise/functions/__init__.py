"""Column functions for cleaning and parsing raw values, using native Spark expressions (no UDFs)."""

from pyspark.sql import Column

ColumnOrName = Column | str
