"""Word statistics: normalized lines, tokens, counts and the reports on them.

Counting is one hash aggregation keyed by word, with map-side partial
counts, so the hottest words (the empty token, "the") are combined on each
executor before the shuffle.  Reports over the counted vocabulary use
aggregations and bounded top-k selections, never a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import normalize, split_tokens
from tessera.operators.indexing import top_k, top_k_per_group


def normalized_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Replace ``text_col`` by its normalized form ``norm`` (null stays null)."""
    return lines.withColumn("norm", normalize(F.col(text_col))).drop(text_col)


def tokens(norm_lines: DataFrame, keys: list[str], keep_empty: bool = True) -> DataFrame:
    """One row per token: ``keys``, pos (0-based) and token.

    Splitting on each single space keeps the empty tokens that doubled
    spaces and empty lines produce; a null line gives none.
    """
    out = norm_lines.select(*keys, F.posexplode(split_tokens(F.col("norm"))).alias("pos", "token"))
    out = out.withColumn("pos", F.col("pos").cast("int"))
    if not keep_empty:
        out = out.where(F.col("token") != "")
    return out


def word_counts(toks: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``by`` columns, word, n: occurrences of each distinct token."""
    by = by or []
    return (toks.groupBy(*by, F.col("token").alias("word"))
                .agg(F.count(F.lit(1)).alias("n")))


def count_stats(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """n_tokens, n_words, mean, population variance and standard deviation of n.

    Without ``by`` an empty vocabulary gives no row.
    """
    by = by or []
    out = counts.groupBy(*by).agg(
        F.sum("n").cast("bigint").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_words"),
        F.var_pop("n").alias("var_count"),
        F.stddev_pop("n").alias("stddev_count"))
    out = out.where(F.col("n_words") > 0)
    return out.select(*by, "n_tokens", "n_words",
                      (F.col("n_tokens") / F.col("n_words")).alias("mean_count"),
                      "var_count", "stddev_count")


def _by_count_desc() -> list[Column]:
    # Whole (count, word) tuples compared, both descending: count ties go
    # to the later word in binary order.
    return [F.col("n").desc(), F.col("word").desc()]


def _by_length_asc() -> list[Column]:
    return [F.char_length("word").asc(), F.col("word").asc()]


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """rank, word, n for the k largest (n, word) tuples."""
    return top_k(counts, k, _by_count_desc()).select("rank", "word", "n")


def shortest_words(counts: DataFrame, k: int) -> DataFrame:
    """rank, word, length, n for the k least (length, word) pairs."""
    out = top_k(counts, k, _by_length_asc())
    return out.select("rank", "word", F.char_length("word").cast("int").alias("length"), "n")


def longest_of_top(counts: DataFrame, k: int = 5, by: list[str] | None = None) -> DataFrame:
    """Among the k most frequent words, the first of greatest length.

    Returns ``by``, word, length, n.  With ``by`` the top k is taken per group.
    """
    by = by or []
    top = (top_k_per_group(counts, by, k, _by_count_desc()) if by
           else top_k(counts, k, _by_count_desc()))
    pick = F.min(F.struct((-F.char_length("word")).alias("neg_len"), F.col("rank"),
                          F.col("word"), F.col("n"))).alias("p")
    out = top.groupBy(*by).agg(pick)
    return out.select(*by, F.col("p.word").alias("word"),
                      (-F.col("p.neg_len")).cast("int").alias("length"), F.col("p.n").alias("n"))


def most_frequent_of_shortest(counts: DataFrame, k: int = 10,
                              by: list[str] | None = None) -> DataFrame:
    """Among the k shortest words (ties by word), the first of greatest n.

    Returns ``by``, word, n, length.
    """
    by = by or []
    short = (top_k_per_group(counts, by, k, _by_length_asc()) if by
             else top_k(counts, k, _by_length_asc()))
    pick = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("rank"), F.col("word"))).alias("p")
    out = short.groupBy(*by).agg(pick)
    return out.select(*by, F.col("p.word").alias("word"), (-F.col("p.neg_n")).alias("n"),
                      F.char_length("p.word").cast("int").alias("length"))


def frequency_report(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The word-statistics report: totals, spread, longest top word, most frequent short word."""
    grouped = bool(by)
    if not grouped:
        # One group for the whole vocabulary, so the three parts join on a key.
        counts = counts.withColumn("_all", F.lit(0))
        by = ["_all"]
    stats = count_stats(counts, by)
    longest = longest_of_top(counts, 5, by).select(
        *by, F.col("word").alias("longest_top_word"), F.col("length").alias("longest_top_length"))
    shortest = most_frequent_of_shortest(counts, 10, by).select(
        *by, F.col("word").alias("shortest_frequent_word"),
        F.col("n").alias("shortest_frequent_count"))
    out = stats.join(longest, by).join(shortest, by)
    if not grouped:
        by = []
    return out.select(*by, "n_tokens", "n_words", "mean_count", "stddev_count",
                      "longest_top_word", "longest_top_length",
                      "shortest_frequent_word", "shortest_frequent_count")


def ngrams(norm_lines: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Runs of ``n`` consecutive tokens within each line, joined by single spaces.

    Built from each normalized line's token array with one slice per start
    position, so runs never cross lines and a line of t tokens gives
    max(t - n + 1, 0); the work is linear in the line length.
    """
    arr = split_tokens(F.col("norm"))
    starts = F.sequence(F.lit(1), F.size(arr) - n + 1)
    grams = F.when(F.size(arr) >= n,
                   F.transform(starts, lambda i: F.array_join(F.slice(arr, i, n), " ")))
    return norm_lines.select(*keys, F.explode(grams).alias("gram"))
