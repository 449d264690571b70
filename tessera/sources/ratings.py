"""The rating feed: headerless ``user,item,rating`` lines delivered in batches.

Batches can be replayed, so a (batch_id, line_no) counts once, from its
first-received row.  A line is valid when it has exactly three
comma-separated fields that, trimmed of spaces, tabs, CR and LF, are
decimals; user and item must be whole numbers (``12.0`` is allowed) from 1
to 2^31 - 1 and the rating must lie in [1, 5].  Parsing never fails the
job: invalid lines are flagged and can be routed to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.corpus import first_rows

DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
WHOLE = r"^[+-]?[0-9]+(\.0+)?$"
_EDGES = r"^[ \t\r\n]+|[ \t\r\n]+$"
MAX_ID = 2147483647


def first_received(raw: DataFrame) -> DataFrame:
    """One row per (batch_id, line_no): the earliest received, ties by least line.

    Rows equal in both can still differ in sent_at; the earliest non-null
    sent_at is taken then, so the choice never depends on row order.
    """
    return first_rows(raw, ["batch_id", "line_no"],
                      [F.col("received_at"), F.col("line"), F.col("sent_at").isNull(), F.col("sent_at")],
                      ["line", "sent_at", "received_at"])


def _field(fields: Column, i: int) -> Column:
    return F.regexp_replace(F.get(fields, i), _EDGES, "")


def _whole_id(s: Column) -> tuple[Column, Column]:
    value = s.try_cast("decimal(38,6)")
    ok = s.rlike(WHOLE) & value.between(1, MAX_ID)
    return ok, value


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add valid, user_id INT, item_id INT and rating DOUBLE (null when invalid)."""
    fields = F.split(F.col("line"), ",", -1)
    user_s, item_s, rating_s = _field(fields, 0), _field(fields, 1), _field(fields, 2)
    user_ok, user_v = _whole_id(user_s)
    item_ok, item_v = _whole_id(item_s)
    rating_v = rating_s.try_cast("decimal(38,18)")
    rating_ok = rating_s.rlike(DECIMAL) & rating_v.between(1, 5)
    valid = F.coalesce((F.size(fields) == 3) & user_ok & item_ok & rating_ok, F.lit(False))
    return (lines.withColumn("valid", valid)
                 .withColumn("user_id", F.when(valid, user_v.cast("int")))
                 .withColumn("item_id", F.when(valid, item_v.cast("int")))
                 .withColumn("rating", F.when(valid, rating_v.cast("double"))))


def parsed_ratings(raw: DataFrame) -> DataFrame:
    """batch_id, line_no, line, valid, user_id, item_id, rating, sent_at, received_at."""
    return parse_lines(first_received(raw))


def valid_ratings(raw: DataFrame) -> DataFrame:
    return parsed_ratings(raw).where("valid").drop("valid", "line")


def current_ratings(valid: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): its current rating and how many lines rated it.

    The current rating has the latest sent_at (nulls lowest), then the
    latest received_at, the largest batch_id and the largest line_no.  It
    is a ``max(struct)`` aggregation keyed by the pair, so replays, late
    rows and the order batches are merged in cannot change the result.
    """
    latest = F.max(F.struct("sent_at", "received_at", "batch_id", "line_no", "rating")).alias("c")
    out = valid.groupBy("user_id", "item_id").agg(latest, F.count(F.lit(1)).alias("n_ratings"))
    return out.select("user_id", "item_id", F.col("c.rating").alias("rating"),
                      F.col("c.sent_at").alias("rated_at"),
                      F.col("c.received_at").alias("received_at"),
                      F.col("c.batch_id").alias("batch_id"),
                      F.col("c.line_no").alias("line_no"), "n_ratings")
