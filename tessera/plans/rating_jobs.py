"""Jobs over the rating feed: parsing, merging, reports and baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import STRIP_PATTERN
from tessera.operators.similarity import jaccard_join
from tessera.operators.upsert import RatingsTable
from tessera.plans.sql_fragments import RATINGS
from tessera.session import scratch_path
from tessera.sources import ratings as R
from tessera.sources.tables import read_table, write_parsed


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rating_lines")


def valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.valid_ratings(raw_lines(spark, tables_dir))


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.current_ratings(valid(spark, tables_dir))


def parse_rating_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """batch_id, line_no, valid, user_id, item_id, rating, sent_at per distinct line.

    The parsed lines are written once, partitioned by ``valid``: the
    ``valid=true`` folder is the ratings table and ``valid=false`` the
    quarantine with batch and line number.  A replayed batch repeats keys
    that collapse to one row, so it adds nothing.
    """
    out_dir = out_dir or scratch_path(spark, "parsed_ratings")
    parsed = R.parsed_ratings(raw_lines(spark, tables_dir))
    lines = write_parsed(parsed.select("batch_id", "line_no", "line", "user_id", "item_id", "rating", "sent_at", "valid"), out_dir)
    return lines.select("batch_id", "line_no", "valid", "user_id", "item_id", "rating", "sent_at")


PARSE_RATING_LINES_SQL = "WITH " + RATINGS + """
SELECT batch_id, line_no, valid, user_id, item_id, rating, sent_at FROM parsed_ratings"""


VALID_RATING_LINES_SQL = "WITH " + RATINGS + """
SELECT batch_id, line_no, user_id, item_id, rating, sent_at FROM valid_ratings"""


def rating_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: rows, distinct lines, valid and invalid lines, first arrival.

    Aggregates by (batch, line) first, counting delivered copies, and then
    by batch, so the raw rows are read and shuffled once.
    """
    raw = raw_lines(spark, tables_dir)
    copies = raw.groupBy("batch_id", "line_no").agg(F.count(F.lit(1)).alias("copies"),
                                                    F.min(F.struct(F.col("received_at"), F.col("line"))).alias("c"))
    per_line = R.parse_lines(copies.select("batch_id", "line_no", "copies",
                                           F.col("c.line").alias("line"),
                                           F.col("c.received_at").alias("received_at")))
    return per_line.groupBy("batch_id").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("valid").alias("n_valid"),
        F.count_if(~F.col("valid")).alias("n_invalid"),
        F.min("received_at").alias("first_received_at"))


RATING_VALIDATION_REPORT_SQL = "WITH " + RATINGS + """,
rowsn AS (SELECT batch_id, count(*)::BIGINT AS n_rows, min(received_at) AS first_received_at
          FROM rating_lines GROUP BY batch_id)
SELECT p.batch_id, r.n_rows, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE valid)::BIGINT AS n_valid,
       count(*) FILTER (WHERE NOT valid)::BIGINT AS n_invalid, r.first_received_at
FROM parsed_ratings p JOIN rowsn r USING (batch_id) GROUP BY p.batch_id, r.n_rows, r.first_received_at"""


def merge_rating_batches(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """user_id, item_id, rating, rated_at, n_ratings: the table after merging the feed's batches.

    ``table_dir`` names a ratings table to go on with; batches it has are not
    merged again.  Without it a new table is made.
    """
    table = RatingsTable(spark, table_dir or scratch_path(spark, "ratings_table"))
    table.merge(raw_lines(spark, tables_dir))
    return table.read()


MERGE_RATING_BATCHES_SQL = "WITH " + RATINGS + """
SELECT user_id, item_id, rating, sent_at AS rated_at, n_ratings::BIGINT AS n_ratings
FROM current_ratings"""


def rating_merge_log(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """batch_id, n_inserted, n_updated, n_kept: what each batch of the feed changed in the ratings table."""
    table = RatingsTable(spark, table_dir or scratch_path(spark, "ratings_table"))
    table.merge(raw_lines(spark, tables_dir))
    return table.merged_batches()


RATING_MERGE_LOG_SQL = "WITH " + RATINGS + """,
arrivals AS (SELECT batch_id, row_number() OVER (ORDER BY min(received_at), batch_id) AS turn
             FROM rating_lines GROUP BY batch_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                                        ORDER BY sent_at NULLS FIRST, received_at, batch_id, line_no) AS place
           FROM valid_ratings),
best AS (SELECT user_id, item_id, turn, max(place) AS place FROM ranked JOIN arrivals USING (batch_id) GROUP BY 1, 2, 3),
compared AS (SELECT b.turn, b.place, (SELECT max(o.place) FROM best o WHERE o.user_id = b.user_id
                                      AND o.item_id = b.item_id AND o.turn < b.turn) AS before
             FROM best b)
SELECT batch_id, count(*) FILTER (WHERE place IS NOT NULL AND before IS NULL)::BIGINT AS n_inserted,
       count(*) FILTER (WHERE place > before)::BIGINT AS n_updated,
       count(*) FILTER (WHERE place < before)::BIGINT AS n_kept
FROM arrivals LEFT JOIN compared USING (turn) GROUP BY batch_id"""


def duplicate_rating_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs rated by two or more valid lines, with how their values disagree."""
    v = valid(spark, tables_dir)
    out = v.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("rating").alias("n_values"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))
    return out.where(F.col("n_ratings") >= 2)


DUPLICATE_RATING_PAIRS_SQL = "WITH " + RATINGS + """
SELECT user_id, item_id, count(*)::BIGINT AS n_ratings, count(DISTINCT rating)::BIGINT AS n_values,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM valid_ratings GROUP BY 1, 2 HAVING count(*) >= 2"""


def user_rating_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """user_id, ratings: each user's current rating values, ascending, repeats kept.

    Values are counted per (user, value) first, so a prolific user's group
    holds one row per distinct value; the list is only expanded in the
    output row.
    """
    cur = current(spark, tables_dir)
    per_value = cur.groupBy("user_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    lists = per_value.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("rating", "c"))).alias("vc"))
    return lists.select("user_id", F.flatten(F.transform(
        "vc", lambda x: F.array_repeat(x["rating"], x["c"].cast("int")))).alias("ratings"))


USER_RATING_LISTS_SQL = "WITH " + RATINGS + """
SELECT user_id, list(rating ORDER BY rating) AS ratings FROM current_ratings GROUP BY user_id"""


def item_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """item_id, title, n, mean_rating, var_rating per rated item (title null if uncatalogued)."""
    cur = current(spark, tables_dir)
    per_item = cur.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"),
                                          F.avg("rating").alias("mean_rating"),
                                          F.var_pop("rating").alias("var_rating"))
    items = read_table(spark, tables_dir, "rated_items").select(
        F.col("item_id").alias("catalog_id"), "title")
    return (per_item.join(items, per_item["item_id"] == items["catalog_id"], "left")
                    .select("item_id", "title", "n", "mean_rating", "var_rating"))


ITEM_RATING_SUMMARY_SQL = "WITH " + RATINGS + """
SELECT c.item_id, i.title, count(*)::BIGINT AS n, avg(rating) AS mean_rating,
       var_pop(rating) AS var_rating
FROM current_ratings c LEFT JOIN rated_items i ON c.item_id = i.item_id GROUP BY c.item_id, i.title"""


def user_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: count, mean, min and max of current ratings and their time span."""
    cur = current(spark, tables_dir)
    return cur.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
        F.min("rated_at").alias("first_rated_at"), F.max("rated_at").alias("last_rated_at"))


USER_RATING_SUMMARY_SQL = "WITH " + RATINGS + """
SELECT user_id, count(*)::BIGINT AS n, avg(rating) AS mean_rating, min(rating) AS min_rating,
       max(rating) AS max_rating, min(sent_at) AS first_rated_at, max(sent_at) AS last_rated_at
FROM current_ratings GROUP BY user_id"""


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """rating, n: how many pairs currently hold each value."""
    return current(spark, tables_dir).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


RATING_HISTOGRAM_SQL = "WITH " + RATINGS + """
SELECT rating, count(*)::BIGINT AS n FROM current_ratings GROUP BY rating"""


def rating_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: valid lines, their rating sum, rated pairs, the sum of current ratings.

    The pair totals are summed from the per-pair aggregation, whose rows
    also carry each pair's line count and rating sum, so one pass over the
    valid lines gives both halves.
    """
    v = valid(spark, tables_dir)
    latest = F.max(F.struct("sent_at", "received_at", "batch_id", "line_no", "rating")).alias("c")
    pairs = v.groupBy("user_id", "item_id").agg(latest, F.count(F.lit(1)).alias("k"),
                                                F.sum("rating").alias("s"))
    return pairs.agg(
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("n_valid_lines"),
        F.coalesce(F.sum("s"), F.lit(0.0)).alias("sum_valid"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.coalesce(F.sum("c.rating"), F.lit(0.0)).alias("sum_current"))


RATING_TOTALS_SQL = "WITH " + RATINGS + """
SELECT (SELECT count(*) FROM valid_ratings)::BIGINT AS n_valid_lines,
       (SELECT COALESCE(sum(rating), 0) FROM valid_ratings)::DOUBLE AS sum_valid,
       (SELECT count(*) FROM current_ratings)::BIGINT AS n_pairs,
       (SELECT COALESCE(sum(rating), 0) FROM current_ratings)::DOUBLE AS sum_current"""


def item_mean_baseline_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mse_item_mean, mse_global_mean of two constant-per-item baselines.

    Predicting each rating by its item's mean leaves, per item, n_i times
    the item's population variance as squared error; predicting by the
    global mean leaves N times the global population variance.  Both come
    from aggregations, with no join of predictions back to ratings.
    """
    cur = current(spark, tables_dir)
    per_item = cur.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_i"),
                                          F.var_pop("rating").alias("v_i"),
                                          F.sum("rating").alias("s_i"),
                                          F.sum(F.col("rating") * F.col("rating")).alias("q_i"))
    tot = per_item.agg(F.sum("n_i").alias("n"), F.sum(F.col("n_i") * F.col("v_i")).alias("sse"),
                       F.sum("s_i").alias("s"), F.sum("q_i").alias("q"))
    mean = F.col("s") / F.col("n")
    return tot.where(F.col("n") > 0).select(
        F.col("n").cast("bigint").alias("n"), (F.col("sse") / F.col("n")).alias("mse_item_mean"),
        F.greatest(F.col("q") / F.col("n") - mean * mean, F.lit(0.0)).alias("mse_global_mean"))


ITEM_MEAN_BASELINE_MSE_SQL = "WITH " + RATINGS + """,
im AS (SELECT item_id, avg(rating) AS m FROM current_ratings GROUP BY item_id),
gm AS (SELECT avg(rating) AS g FROM current_ratings)
SELECT count(*)::BIGINT AS n, avg((c.rating - im.m) ^ 2) AS mse_item_mean,
       avg((c.rating - gm.g) ^ 2) AS mse_global_mean
FROM current_ratings c JOIN im USING (item_id), gm HAVING count(*) > 0"""


def category_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """category, n_items, n_ratings, mean_rating over catalogued items.

    Ratings are summed per item before joining the catalog, so the join
    sees one row per item on each side.
    """
    cur = current(spark, tables_dir)
    per_item = cur.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_i"), F.sum("rating").alias("s_i"))
    items = read_table(spark, tables_dir, "rated_items").select(
        F.col("item_id").alias("catalog_id"),
        F.lower(F.regexp_replace("category", STRIP_PATTERN, "")).alias("category"))
    joined = per_item.join(items, per_item["item_id"] == items["catalog_id"])
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("n_i").cast("bigint").alias("n_ratings"),
        (F.sum("s_i") / F.sum("n_i")).alias("mean_rating"))


CATEGORY_RATING_SUMMARY_SQL = "WITH " + RATINGS + r""",
cat AS (SELECT item_id, lower(regexp_replace(category, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS category
        FROM rated_items)
SELECT category, count(DISTINCT c.item_id)::BIGINT AS n_items, count(*)::BIGINT AS n_ratings,
       avg(rating) AS mean_rating
FROM current_ratings c JOIN cat ON c.item_id = cat.item_id GROUP BY category"""


def rating_arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """day, n_lines, n_late (over an hour), max_delay_seconds per day of rating."""
    v = valid(spark, tables_dir)
    delay_us = F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("received_at"))
    return (v.withColumn("delay_us", delay_us)
             .groupBy(F.to_date("sent_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("n_lines"),
                  F.count_if(F.col("delay_us") > 3600 * 1000000).alias("n_late"),
                  F.floor(F.max("delay_us") / 1000000).cast("bigint").alias("max_delay_seconds")))


RATING_ARRIVAL_LATENESS_SQL = "WITH " + RATINGS + """
SELECT CAST(sent_at AS DATE) AS day, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE received_at > sent_at + INTERVAL 1 HOUR)::BIGINT AS n_late,
       floor(max(epoch_us(received_at) - epoch_us(sent_at)) / 1000000)::BIGINT AS max_delay_seconds
FROM valid_ratings GROUP BY 1"""


def item_cooccurrence_jaccard(spark: SparkSession, tables_dir: str, t: float = 0.5,
                              min_common: int = 5) -> DataFrame:
    """item_a < item_b, n_common, jaccard for items whose rater sets overlap strongly."""
    raters = current(spark, tables_dir).select(F.col("item_id").alias("id"),
                                               F.col("user_id").alias("elem"))
    pairs = jaccard_join(raters, t, min_common=min_common)
    return pairs.select(F.col("id_a").alias("item_a"), F.col("id_b").alias("item_b"),
                        "n_common", "jaccard")


ITEM_COOCCURRENCE_JACCARD_SQL = "WITH " + RATINGS + """,
sz AS (SELECT item_id, count(*) AS s FROM current_ratings GROUP BY item_id),
co AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*)::BIGINT AS n_common
       FROM current_ratings a JOIN current_ratings b ON a.user_id = b.user_id AND a.item_id < b.item_id
       GROUP BY 1, 2)
SELECT item_a, item_b, n_common, n_common / (sa.s + sb.s - n_common) AS jaccard
FROM co JOIN sz sa ON sa.item_id = item_a JOIN sz sb ON sb.item_id = item_b
WHERE n_common >= 5 AND n_common / (sa.s + sb.s - n_common) >= 0.5"""
