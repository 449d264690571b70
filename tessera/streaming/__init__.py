"""Structured Streaming jobs: each reads a landing folder of Parquet files as a
stream, keeps its state in Spark's checkpointed state store or in
batch-id-keyed output folders, and survives restarts without losing or
double-applying input."""
