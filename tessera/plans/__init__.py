"""Jobs: one function per query, taking a SparkSession and a folder of tables.

Each job returns a DataFrame.  Where plain SQL can state the result, a
DuckDB query over the same tables sits beside the job as a constant named
``<JOB>_SQL``; the tests compare the two.
"""
