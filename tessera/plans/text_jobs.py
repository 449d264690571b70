"""Word-statistics jobs over the scanned corpus (``text_lines``).

All of them start from the corpus: one current line per (book_id, line_no),
normalized (lower case, trimmed, only a-z, 0-9 and space) and split on
single spaces with empty tokens kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import char_length, normalize
from tessera.operators import words as W
from tessera.operators.indexing import top_k, top_k_per_group, with_global_index
from tessera.operators.sketches import heavy_hitters
from tessera.operators.text_clusters import cluster_texts, word_vectors
from tessera.plans.sql_fragments import (CORPUS, NORMED, PASSAGE_TOKENS, TOKENS,
                                         WORDS_PRELUDE, norm_sql)
from tessera.session import scratch_path
from tessera.sources.corpus import current_lines
from tessera.sources.tables import read_table


# --- shared building blocks -------------------------------------------------

def corpus(spark: SparkSession, tables_dir: str, with_copies: bool = False) -> DataFrame:
    return current_lines(read_table(spark, tables_dir, "text_lines"), with_copies)


def corpus_tokens(spark: SparkSession, tables_dir: str, keys=("book_id", "line_no")) -> DataFrame:
    lines = corpus(spark, tables_dir).select("book_id", "line_no", "line")
    return W.tokens(W.normalized_lines(lines), list(keys))


def corpus_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.word_counts(corpus_tokens(spark, tables_dir))


def passage_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = read_table(spark, tables_dir, "passages").select("passage_id", "text")
    return W.tokens(W.normalized_lines(texts, "text"), ["passage_id"])


# --- jobs -------------------------------------------------------------------

def normalize_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """book_id, line_no, norm for every corpus line."""
    lines = corpus(spark, tables_dir).select("book_id", "line_no", "line")
    return W.normalized_lines(lines)


NORMALIZE_TEXT_LINES_SQL = "WITH " + CORPUS + "," + NORMED + " SELECT * FROM normed"


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """book_id, line_no, pos, token for every token of every corpus line."""
    return corpus_tokens(spark, tables_dir)


TOKENIZE_LINES_SQL = "WITH " + CORPUS + "," + NORMED + "," + TOKENS + " SELECT * FROM tokens"


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """word, n over the whole corpus."""
    return corpus_counts(spark, tables_dir)


WORD_COUNTS_SQL = WORDS_PRELUDE + " SELECT word, n FROM counts"


def word_count_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token total, vocabulary size, mean, population variance and deviation of counts."""
    return W.count_stats(corpus_counts(spark, tables_dir)).select(
        "n_tokens", "n_words", "mean_count", "var_count", "stddev_count")


WORD_COUNT_STATS_SQL = WORDS_PRELUDE + """
SELECT sum(n)::BIGINT AS n_tokens, count(*)::BIGINT AS n_words,
       sum(n) / count(*) AS mean_count, var_pop(n) AS var_count, stddev_pop(n) AS stddev_count
FROM counts HAVING count(*) > 0"""


def longest_of_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest of the five most frequent words: word, length, n."""
    return W.longest_of_top(corpus_counts(spark, tables_dir), 5)


LONGEST_OF_TOP_WORDS_SQL = WORDS_PRELUDE + """,
top5 AS (SELECT *, row_number() OVER (ORDER BY n DESC, word DESC) AS r FROM counts
         ORDER BY n DESC, word DESC LIMIT 5)
SELECT word, length(word)::INTEGER AS length, n FROM top5
ORDER BY length(word) DESC, r LIMIT 1"""


def most_frequent_of_shortest_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent of the ten shortest words: word, n, length."""
    return W.most_frequent_of_shortest(corpus_counts(spark, tables_dir), 10)


MOST_FREQUENT_OF_SHORTEST_WORDS_SQL = WORDS_PRELUDE + """,
short AS (SELECT *, row_number() OVER (ORDER BY length(word), word) AS r FROM counts
          ORDER BY length(word), word LIMIT 10)
SELECT word, n, length(word)::INTEGER AS length FROM short ORDER BY n DESC, r LIMIT 1"""


def top_k_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """rank, word, n of the k largest (n, word) tuples."""
    return W.top_words(corpus_counts(spark, tables_dir), k)


TOP_K_WORDS_SQL = WORDS_PRELUDE + """
SELECT * FROM (SELECT row_number() OVER (ORDER BY n DESC, word DESC)::INTEGER AS rank, word, n
               FROM counts) WHERE rank <= 20"""


def bottom_k_shortest_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """rank, word, length, n of the k shortest words, ties alphabetical."""
    return W.shortest_words(corpus_counts(spark, tables_dir), k)


BOTTOM_K_SHORTEST_WORDS_SQL = WORDS_PRELUDE + """
SELECT * FROM (SELECT row_number() OVER (ORDER BY length(word), word)::INTEGER AS rank, word,
                      length(word)::INTEGER AS length, n FROM counts) WHERE rank <= 10"""


def word_rank_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """word, n, rank: the whole vocabulary in frequency order, gapless 1-based rank."""
    counts = corpus_counts(spark, tables_dir)
    ranked = with_global_index(counts, [F.col("n").desc(), F.col("word").asc()], "rank")
    return ranked.select("word", "n", (F.col("rank") + 1).alias("rank"))


WORD_RANK_TABLE_SQL = WORDS_PRELUDE + """
SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank FROM counts"""


def frequency_of_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, n_words: how many words occur exactly n times."""
    counts = corpus_counts(spark, tables_dir)
    return counts.groupBy("n").agg(F.count(F.lit(1)).alias("n_words"))


FREQUENCY_OF_FREQUENCIES_SQL = WORDS_PRELUDE + """
SELECT n, count(*)::BIGINT AS n_words FROM counts GROUP BY n"""


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """length, n_words, n_tokens per character length of the vocabulary."""
    counts = corpus_counts(spark, tables_dir)
    return (counts.groupBy(char_length(F.col("word")).cast("int").alias("length"))
                  .agg(F.count(F.lit(1)).alias("n_words"), F.sum("n").cast("bigint").alias("n_tokens")))


WORD_LENGTH_HISTOGRAM_SQL = WORDS_PRELUDE + """
SELECT length(word)::INTEGER AS length, count(*)::BIGINT AS n_words, sum(n)::BIGINT AS n_tokens
FROM counts GROUP BY 1"""


def word_frequency_report(spark: SparkSession, tables_dir: str,
                          counts_dir: str | None = None) -> DataFrame:
    """The word-statistics job.

    Scans the corpus with a declared schema, drops repeated
    (book_id, line_no) rows, writes the word-count table to ``counts_dir``
    (a new folder under the checkpoint root by default) and reports, from
    that table, totals, spread, the longest of the top five words and the
    most frequent of the ten shortest.
    """
    counts_dir = counts_dir or scratch_path(spark, "word_counts")
    corpus_counts(spark, tables_dir).write.parquet(counts_dir)
    counts = spark.read.parquet(counts_dir)
    return W.frequency_report(counts)


WORD_FREQUENCY_REPORT_SQL = WORDS_PRELUDE + """,
stats AS (SELECT sum(n)::BIGINT AS n_tokens, count(*)::BIGINT AS n_words,
                 sum(n) / count(*) AS mean_count, stddev_pop(n) AS stddev_count FROM counts
          HAVING count(*) > 0),
top5 AS (SELECT *, row_number() OVER (ORDER BY n DESC, word DESC) AS r FROM counts
         ORDER BY n DESC, word DESC LIMIT 5),
lng AS (SELECT word, length(word)::INTEGER AS len FROM top5 ORDER BY length(word) DESC, r LIMIT 1),
short AS (SELECT *, row_number() OVER (ORDER BY length(word), word) AS r FROM counts
          ORDER BY length(word), word LIMIT 10),
frq AS (SELECT word, n FROM short ORDER BY n DESC, r LIMIT 1)
SELECT n_tokens, n_words, mean_count, stddev_count, lng.word AS longest_top_word,
       lng.len AS longest_top_length, frq.word AS shortest_frequent_word,
       frq.n AS shortest_frequent_count
FROM stats, lng, frq"""


def word_counts_by_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """book_id, word, n."""
    return W.word_counts(corpus_tokens(spark, tables_dir), ["book_id"])


WORD_COUNTS_BY_BOOK_SQL = WORDS_PRELUDE + """
SELECT book_id, token AS word, count(*)::BIGINT AS n FROM tokens GROUP BY 1, 2"""


def top_words_per_book(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """book_id, rank, word, n: each book's five largest (n, word) tuples."""
    counts = W.word_counts(corpus_tokens(spark, tables_dir), ["book_id"])
    top = top_k_per_group(counts, ["book_id"], k, [F.col("n").desc(), F.col("word").desc()])
    return top.select("book_id", "rank", "word", "n")


TOP_WORDS_PER_BOOK_SQL = WORDS_PRELUDE + """,
bc AS (SELECT book_id, token AS word, count(*)::BIGINT AS n FROM tokens GROUP BY 1, 2)
SELECT book_id, rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY n DESC, word DESC)::INTEGER AS rank
  FROM bc) WHERE rank <= 5"""


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """word, n_books, n: books using each word and its total count.

    Counted per (book, word) first, so the second aggregation sees one row
    per book and word instead of one per token.
    """
    by_book = W.word_counts(corpus_tokens(spark, tables_dir), ["book_id"])
    return by_book.groupBy("word").agg(F.count(F.lit(1)).alias("n_books"),
                                       F.sum("n").cast("bigint").alias("n"))


WORD_DOCUMENT_FREQUENCY_SQL = WORDS_PRELUDE + """
SELECT token AS word, count(DISTINCT book_id)::BIGINT AS n_books, count(*)::BIGINT AS n
FROM tokens GROUP BY 1"""


def book_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """book_id, rank, word, n, n_books, score: the words that set each book apart from the others.

    The score is n * ln(books / books with the word), so a word of every book never appears.
    """
    counts = W.word_counts(corpus_tokens(spark, tables_dir).where(F.col("token") != ""), ["book_id"])
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_books"))
    books = read_table(spark, tables_dir, "text_lines").agg(F.count_distinct("book_id").alias("books"))
    score = F.round(F.col("n") * F.log(F.col("books") / F.col("n_books")), 6)
    scored = counts.join(spread, "word").crossJoin(books).withColumn("score", score).where(F.col("score") > 0)
    top = top_k_per_group(scored, ["book_id"], k, [F.col("score").desc(), F.col("word")])
    return top.select("book_id", "rank", "word", "n", "n_books", "score")


BOOK_KEYWORDS_SQL = WORDS_PRELUDE + """,
bc AS (SELECT book_id, token AS word, count(*)::BIGINT AS n FROM tokens WHERE token <> '' GROUP BY 1, 2),
scored AS (SELECT *, round(n * ln((SELECT count(DISTINCT book_id) FROM text_lines) / n_books), 6) AS score
           FROM (SELECT *, count(*) OVER (PARTITION BY word) AS n_books FROM bc))
SELECT book_id, rank, word, n, n_books, score FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY score DESC, word)::INTEGER AS rank
  FROM scored WHERE score > 0) WHERE rank <= 10"""


def book_word_clusters(spark: SparkSession, tables_dir: str, k: int = 4, max_iter: int = 20) -> DataFrame:
    """book_id, cluster, similarity: books that use the same words, grouped without any label.

    Words count as in ``book_keywords``; books without a word that some other book lacks have no row.
    """
    counts = W.word_counts(corpus_tokens(spark, tables_dir).where(F.col("token") != ""), ["book_id"])
    books = read_table(spark, tables_dir, "text_lines").agg(F.count_distinct("book_id").alias("texts"))
    return cluster_texts(word_vectors(counts, "book_id", books), "book_id", k, scratch_path(spark, "book_clusters"), max_iter=max_iter)


def word_trigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """trigram, n: runs of three consecutive tokens within a line."""
    lines = W.normalized_lines(corpus(spark, tables_dir).select("book_id", "line_no", "line"))
    grams = W.ngrams(lines, [], 3)
    return grams.groupBy(F.col("gram").alias("trigram")).agg(F.count(F.lit(1)).alias("n"))


WORD_TRIGRAMS_SQL = "WITH " + CORPUS + "," + NORMED + """,
arr AS (SELECT string_split(norm, ' ') AS a FROM normed WHERE norm IS NOT NULL),
grams AS (SELECT unnest([array_to_string(a[i:i + 2], ' ') for i in range(1, len(a) - 1)]) AS g
          FROM arr WHERE len(a) >= 3)
SELECT g AS trigram, count(*)::BIGINT AS n FROM grams GROUP BY 1"""


def combined_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """word, n over the bag union of corpus lines and passage texts."""
    both = corpus_tokens(spark, tables_dir).select("token").unionByName(
        passage_tokens(spark, tables_dir).select("token"))
    return W.word_counts(both)


COMBINED_WORD_COUNTS_SQL = WORDS_PRELUDE + "," + PASSAGE_TOKENS + """
SELECT word, sum(n)::BIGINT AS n FROM (SELECT * FROM counts UNION ALL SELECT * FROM pcounts)
GROUP BY word"""


def _both_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """word, n_lines, n_passages with zeros for a missing side (one shuffle)."""
    lines = corpus_tokens(spark, tables_dir).select("token", F.lit(1).alias("in_l"))
    texts = passage_tokens(spark, tables_dir).select("token", F.lit(0).alias("in_l"))
    return (lines.unionByName(texts).groupBy(F.col("token").alias("word"))
                 .agg(F.sum("in_l").cast("bigint").alias("n_lines"),
                      F.sum(1 - F.col("in_l")).cast("bigint").alias("n_passages")))


def shared_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """word, n_lines, n_passages for words found in both sources."""
    both = _both_counts(spark, tables_dir)
    return both.where((F.col("n_lines") > 0) & (F.col("n_passages") > 0))


SHARED_VOCABULARY_SQL = WORDS_PRELUDE + "," + PASSAGE_TOKENS + """
SELECT c.word, c.n AS n_lines, p.n AS n_passages FROM counts c JOIN pcounts p USING (word)"""


def vocabulary_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """word, in_lines, in_passages for every word of either source."""
    both = _both_counts(spark, tables_dir)
    return both.select("word", (F.col("n_lines") > 0).alias("in_lines"),
                       (F.col("n_passages") > 0).alias("in_passages"))


VOCABULARY_UNION_SQL = WORDS_PRELUDE + "," + PASSAGE_TOKENS + """
SELECT COALESCE(c.word, p.word) AS word, c.word IS NOT NULL AS in_lines,
       p.word IS NOT NULL AS in_passages
FROM counts c FULL OUTER JOIN pcounts p ON c.word = p.word"""


def line_length_stats_by_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book: lines, null lines, empty lines, longest and mean raw length."""
    lines = corpus(spark, tables_dir)
    length = char_length(F.col("line"))
    return lines.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("line").isNull()).alias("n_null"),
        F.count_if(F.col("line") == "").alias("n_empty"),
        F.max(length).cast("bigint").alias("max_chars"),
        F.avg(length).alias("mean_chars"))


LINE_LENGTH_STATS_BY_BOOK_SQL = "WITH " + CORPUS + """
SELECT book_id, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE line IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE line = '')::BIGINT AS n_empty, max(length(line))::BIGINT AS max_chars,
       avg(length(line)) AS mean_chars
FROM corpus GROUP BY book_id"""


def corpus_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: stored rows, corpus lines, null lines, characters, tokens, empty tokens."""
    raw = read_table(spark, tables_dir, "text_lines")
    rows = raw.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(0).alias("_k"))
    lines = current_lines(raw)
    norm = W.normalized_lines(lines.withColumn("n_chars_", char_length(F.col("line"))),
                              "line")
    pieces = F.split(F.col("norm"), " ", -1)
    per_line = norm.select(
        F.col("norm").isNull().alias("is_null"), "n_chars_",
        F.coalesce(F.size(pieces), F.lit(0)).alias("n_tok"),
        F.coalesce(F.size(F.filter(pieces, lambda t: t == "")), F.lit(0)).alias("n_empty"))
    line_tot = per_line.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("is_null").alias("n_null_lines"),
        F.coalesce(F.sum("n_chars_"), F.lit(0)).cast("bigint").alias("n_chars"),
        F.coalesce(F.sum("n_tok"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce(F.sum("n_empty"), F.lit(0)).cast("bigint").alias("n_empty_tokens"),
        F.lit(0).alias("_k"))
    return rows.join(line_tot, "_k").select("n_rows", "n_lines", "n_null_lines", "n_chars",
                                            "n_tokens", "n_empty_tokens")


CORPUS_TOTALS_SQL = WORDS_PRELUDE + """
SELECT (SELECT count(*) FROM text_lines)::BIGINT AS n_rows,
       (SELECT count(*) FROM corpus)::BIGINT AS n_lines,
       (SELECT count(*) FROM corpus WHERE line IS NULL)::BIGINT AS n_null_lines,
       (SELECT COALESCE(sum(length(line)), 0) FROM corpus)::BIGINT AS n_chars,
       (SELECT count(*) FROM tokens)::BIGINT AS n_tokens,
       (SELECT count(*) FROM tokens WHERE token = '')::BIGINT AS n_empty_tokens"""


def book_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """book_id, title, lang, n_lines for catalog books that have corpus lines.

    Lines are counted per book before the join, so the join sees one row
    per book on each side.
    """
    counts = corpus(spark, tables_dir).groupBy("book_id").agg(F.count(F.lit(1)).alias("n_lines"))
    books = read_table(spark, tables_dir, "books").select("book_id", "title", "lang")
    return books.join(counts, "book_id").select("book_id", "title", "lang", "n_lines")


BOOK_LINE_COUNTS_SQL = "WITH " + CORPUS + """
SELECT b.book_id, b.title, b.lang, count(*)::BIGINT AS n_lines
FROM books b JOIN corpus c USING (book_id) GROUP BY 1, 2, 3"""


def word_frequency_report_by_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word-statistics report for every book separately."""
    counts = W.word_counts(corpus_tokens(spark, tables_dir), ["book_id"])
    return W.frequency_report(counts, ["book_id"])


WORD_FREQUENCY_REPORT_BY_BOOK_SQL = WORDS_PRELUDE + """,
bc AS (SELECT book_id, token AS word, count(*)::BIGINT AS n FROM tokens GROUP BY 1, 2),
stats AS (SELECT book_id, sum(n)::BIGINT AS n_tokens, count(*)::BIGINT AS n_words,
                 sum(n) / count(*) AS mean_count, stddev_pop(n) AS stddev_count
          FROM bc GROUP BY book_id),
top5 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY n DESC, word DESC) AS r
                        FROM bc) WHERE r <= 5),
lng AS (SELECT * FROM (SELECT book_id, word, length(word)::INTEGER AS len,
                              row_number() OVER (PARTITION BY book_id ORDER BY length(word) DESC, r) AS q
                       FROM top5) WHERE q = 1),
short AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY length(word), word) AS r
                         FROM bc) WHERE r <= 10),
frq AS (SELECT * FROM (SELECT book_id, word, n,
                              row_number() OVER (PARTITION BY book_id ORDER BY n DESC, r) AS q
                       FROM short) WHERE q = 1)
SELECT s.book_id, n_tokens, n_words, mean_count, stddev_count, lng.word AS longest_top_word,
       lng.len AS longest_top_length, frq.word AS shortest_frequent_word,
       frq.n AS shortest_frequent_count
FROM stats s JOIN lng USING (book_id) JOIN frq USING (book_id)"""


# Language codes and names supplied with the lookup join, as (code, name).
LANGUAGE_NAMES = [("de", "German"), ("en", "English"), ("fr", "French"), ("es", "Spanish")]


def literal_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """book_id, lang, language for books whose lang exactly equals a lookup code.

    The lookup is a literal of four rows, so broadcasting it is bounded by
    construction.
    """
    lookup = spark.createDataFrame(LANGUAGE_NAMES, "code STRING, language STRING")
    books = read_table(spark, tables_dir, "books").select("book_id", "lang")
    return (books.join(F.broadcast(lookup), books["lang"] == lookup["code"])
                 .select("book_id", "lang", "language"))


LITERAL_LOOKUP_JOIN_SQL = """
SELECT b.book_id, b.lang, l.language FROM books b
JOIN (VALUES ('de', 'German'), ('en', 'English'), ('fr', 'French'), ('es', 'Spanish'))
     AS l(code, language) ON b.lang = l.code"""


def dedupe_text_line_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct raw row of text_lines (all four columns compared)."""
    return read_table(spark, tables_dir, "text_lines").distinct()


DEDUPE_TEXT_LINE_ROWS_SQL = "SELECT DISTINCT * FROM text_lines"


def global_line_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """book_id, line_no, idx: gapless 0-based position in (book_id, line_no) order."""
    keys = corpus(spark, tables_dir).select("book_id", "line_no")
    return with_global_index(keys, [F.col("book_id"), F.col("line_no")], "idx")


GLOBAL_LINE_INDEX_SQL = "WITH " + CORPUS + """
SELECT book_id, line_no, row_number() OVER (ORDER BY book_id, line_no) - 1 AS idx FROM corpus"""


def take_first_corpus_lines(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """idx, book_id, line_no, line: a preview of the first n corpus lines."""
    lines = corpus(spark, tables_dir).select("book_id", "line_no", "line")
    first = top_k(lines, n, [F.col("book_id"), F.col("line_no")], "rank")
    return first.select((F.col("rank") - 1).cast("int").alias("idx"), "book_id", "line_no", "line")


TAKE_FIRST_CORPUS_LINES_SQL = "WITH " + CORPUS + """
SELECT * FROM (SELECT (row_number() OVER (ORDER BY book_id, line_no) - 1)::INTEGER AS idx,
                      book_id, line_no, line FROM corpus) WHERE idx < 10"""


def approx_distinct_words_by_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """book_id, n_words_approx from a mergeable HLL sketch per book.

    The sketch (lgConfigK 14, about 0.8% standard error) is exact while a
    book's vocabulary is small, and its partial sketches merge across
    executors, so the hot book never needs its words in one place.
    """
    toks = corpus_tokens(spark, tables_dir)
    return toks.groupBy("book_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("token", 14)).cast("bigint").alias("n_words_approx"))


def approx_line_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """book_id, p50, p90 of raw line length, by mergeable quantile summaries."""
    lines = corpus(spark, tables_dir).where(F.col("line").isNotNull())
    q = F.percentile_approx(char_length(F.col("line")), [0.5, 0.9], 10000)
    return (lines.groupBy("book_id").agg(q.alias("q"))
                 .select("book_id", F.col("q")[0].cast("bigint").alias("p50"),
                         F.col("q")[1].cast("bigint").alias("p90")))


def heavy_hitter_words(spark: SparkSession, tables_dir: str, support: float = 0.001) -> DataFrame:
    """word, n_approx for words making up at least ``support`` of all tokens; the counts are exact."""
    return heavy_hitters(corpus_tokens(spark, tables_dir).select("token"), "token", support)


def ingest_text_lines(spark: SparkSession, tables_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Load raw lines into the clean corpus table, partitioned by book.

    One row per (book_id, line_no) with its current line, normalized form,
    token count and number of delivered copies.  The table is written with
    dynamic partition overwrite, so a rerun or a resume after a stop
    rewrites the same partitions with the same content.  Returns the
    written table; ``dropped_repeats`` reports how many rows were dropped.
    """
    out_dir = out_dir or scratch_path(spark, "corpus")
    lines = current_lines(read_table(spark, tables_dir, "text_lines"), with_copies=True)
    norm = lines.withColumn("norm", normalize(F.col("line")))
    table = norm.select(
        "book_id", "line_no", "line", "norm",
        F.coalesce(F.size(F.split("norm", " ", -1)), F.lit(0)).cast("int").alias("n_tokens"),
        "n_copies", "ingested_at")
    # Range partitioning keeps each book's lines in few contiguous tasks (a hot
    # book is split over several), so each book folder gets few files.
    (table.repartitionByRange("book_id", "line_no").write.mode("overwrite")
          .option("partitionOverwriteMode", "dynamic").partitionBy("book_id").parquet(out_dir))
    written = spark.read.parquet(out_dir)
    # Reading folder names back gives the narrowest type that holds them.
    return written.select(F.col("book_id").cast("bigint").alias("book_id"), "line_no", "line", "norm", "n_tokens", "n_copies",
                          "ingested_at")


def dropped_repeats(corpus_table: DataFrame) -> DataFrame:
    """One row: rows dropped as repeats when building the corpus table."""
    return corpus_table.agg((F.sum("n_copies") - F.count(F.lit(1))).cast("bigint")
                            .alias("dropped_rows"))


INGEST_TEXT_LINES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY book_id, line_no
                               ORDER BY ingested_at, line NULLS LAST) AS rn_,
         count(*) OVER (PARTITION BY book_id, line_no) AS n_copies
  FROM text_lines),
cur AS (SELECT book_id, line_no, line, ingested_at, n_copies FROM ranked WHERE rn_ = 1),
nm AS (SELECT *, """ + norm_sql("line") + """ AS norm FROM cur)
SELECT book_id, line_no, line, norm,
       COALESCE(len(string_split(norm, ' ')), 0)::INTEGER AS n_tokens, n_copies::BIGINT AS n_copies,
       ingested_at
FROM nm"""
