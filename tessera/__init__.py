"""tessera: text, vector and rating analytics as Spark DataFrame jobs.

Every job takes a folder of Parquet tables (or DataFrames built from them)
and returns a DataFrame; nothing is computed on the driver beyond
model-sized scalars.
"""

__version__ = "0.1.0"
