"""The corpus: one current line per (book_id, line_no) of the raw scan.

A key can be delivered several times (exact copies, or re-ingested weeks
later).  The current row is the earliest-ingested one; ties go to the least
line in binary order, with null lines last.  One hash-partitioned
aggregation on the key does this, with a map-side partial step, so repeats
are collapsed before the shuffle and no single book becomes a hot group
(the key includes the line number).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_lines(raw: DataFrame, with_copies: bool = False) -> DataFrame:
    """book_id, line_no, line, ingested_at[, n_copies] with one row per key."""
    pick = F.min(F.struct(F.col("ingested_at").alias("ingested_at"),
                          F.col("line").isNull().alias("line_null"),
                          F.col("line").alias("line"))).alias("cur")
    aggs = [pick]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("n_copies"))
    out = raw.groupBy("book_id", "line_no").agg(*aggs)
    cols = ["book_id", "line_no", F.col("cur.line").alias("line"),
            F.col("cur.ingested_at").alias("ingested_at")]
    if with_copies:
        cols.append("n_copies")
    return out.select(*cols)


def first_rows(raw: DataFrame, keys: list[str], order: list, payload: list[str]) -> DataFrame:
    """Keep, per key, the row least by ``order`` (a list of Columns, nulls lowest).

    ``payload`` columns are carried from the chosen row.  Implemented as
    ``min(struct(order..., payload...))`` so it runs as one aggregation.
    """
    fields = [c.alias(f"o{i}") for i, c in enumerate(order)]
    fields += [F.col(p).alias(p) for p in payload]
    out = raw.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("cur"))
    return out.select(*keys, *[F.col(f"cur.{p}").alias(p) for p in payload])
