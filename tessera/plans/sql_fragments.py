"""SQL building blocks shared by the DuckDB statements of the jobs.

They restate, in SQL, the rules the Spark jobs implement: the current
corpus line, line normalization and tokenization, the current point and
rating rows and their validation.
"""

# Unicode white space plus U+001C-U+001F, stripped from both ends of a line.
EDGE = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"

NORM = (r"regexp_replace(regexp_replace(lower(@COL@), '^" + EDGE + r"+|" + EDGE
        + r"+$', '', 'g'), '[^a-z0-9 ]', '', 'g')")


def norm_sql(col: str) -> str:
    """The normalization of ``col`` as a DuckDB expression."""
    return NORM.replace("@COL@", col)

CORPUS = """
corpus AS (
  SELECT book_id, line_no, line, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY book_id, line_no
                                 ORDER BY ingested_at, line NULLS LAST) AS rn_
    FROM text_lines) WHERE rn_ = 1
)"""

NORMED = """
normed AS (
  SELECT book_id, line_no, """ + norm_sql("line") + """ AS norm FROM corpus
)"""

TOKENS = """
tokens AS (
  SELECT book_id, line_no, CAST(unnest(range(len(string_split(norm, ' ')))) AS INTEGER) AS pos,
         unnest(string_split(norm, ' ')) AS token
  FROM normed WHERE norm IS NOT NULL
)"""

COUNTS = """
counts AS (
  SELECT token AS word, count(*)::BIGINT AS n FROM tokens GROUP BY token
)"""

WORDS_PRELUDE = "WITH " + ",".join([CORPUS, NORMED, TOKENS, COUNTS])

PASSAGE_TOKENS = """
ptokens AS (
  SELECT unnest(string_split(""" + norm_sql("text") + """, ' ')) AS token
  FROM passages WHERE text IS NOT NULL
),
pcounts AS (SELECT token AS word, count(*)::BIGINT AS n FROM ptokens GROUP BY token)"""

# A finite decimal: sign, digits with optional fraction or a bare fraction,
# then an optional exponent.
POINT_NUMBER = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

POINTS = r"""
cur_points AS (
  SELECT dataset_id, line_no, line FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_id, line_no
                                 ORDER BY loaded_at, line NULLS LAST) AS rn_
    FROM point_lines) WHERE rn_ = 1
),
parsed_points AS (
  SELECT c.dataset_id, c.line_no, d.dims, d.k_hint,
         string_split(c.line, ' ') AS f_
  FROM cur_points c JOIN datasets d USING (dataset_id)
),
checked_points AS (
  SELECT dataset_id, line_no, dims, k_hint,
         (f_ IS NOT NULL AND len(f_) = dims
          AND len([x for x in f_ if NOT regexp_full_match(x, '""" + POINT_NUMBER[1:-1] + r"""')]) = 0
          AND len([x for x in f_ if regexp_full_match(x, '""" + POINT_NUMBER[1:-1] + r"""')
                   AND isinf(TRY_CAST(x AS DOUBLE))]) = 0) AS valid,
         f_
  FROM parsed_points
),
points AS (
  SELECT dataset_id, line_no, dims, k_hint,
         [CAST(x AS DOUBLE) for x in f_] AS vec
  FROM checked_points WHERE valid
)"""

RATING_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
RATING_WHOLE = r"^[+-]?[0-9]+(\.0+)?$"

RATINGS = r"""
first_lines AS (
  SELECT batch_id, line_no, line, sent_at, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, line_no
                                 ORDER BY received_at, line, sent_at NULLS LAST) AS rn_
    FROM rating_lines) WHERE rn_ = 1
),
split_lines AS (
  SELECT *, [regexp_replace(x, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') for x in string_split(line, ',')] AS f_
  FROM first_lines
),
checked_lines AS (
  SELECT *,
    (len(f_) = 3
     AND regexp_full_match(f_[1], '""" + RATING_WHOLE[1:-1] + r"""')
     AND regexp_full_match(f_[2], '""" + RATING_WHOLE[1:-1] + r"""')
     AND regexp_full_match(f_[3], '""" + RATING_DECIMAL[1:-1] + r"""')
     AND TRY_CAST(f_[1] AS DECIMAL(38, 6)) BETWEEN 1 AND 2147483647
     AND TRY_CAST(f_[2] AS DECIMAL(38, 6)) BETWEEN 1 AND 2147483647
     AND TRY_CAST(f_[3] AS DECIMAL(38, 18)) BETWEEN 1 AND 5) AS valid_
  FROM split_lines
),
parsed_ratings AS (
  SELECT batch_id, line_no, COALESCE(valid_, false) AS valid,
         CASE WHEN valid_ THEN CAST(TRY_CAST(f_[1] AS DECIMAL(38, 6)) AS INTEGER) END AS user_id,
         CASE WHEN valid_ THEN CAST(TRY_CAST(f_[2] AS DECIMAL(38, 6)) AS INTEGER) END AS item_id,
         CASE WHEN valid_ THEN CAST(f_[3] AS DOUBLE) END AS rating,
         sent_at, received_at
  FROM checked_lines
),
valid_ratings AS (SELECT * FROM parsed_ratings WHERE valid),
current_ratings AS (
  SELECT user_id, item_id, rating, sent_at, received_at, n_ratings FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                                 ORDER BY sent_at DESC NULLS LAST, received_at DESC NULLS LAST,
                                          batch_id DESC, line_no DESC) AS rn_,
           count(*) OVER (PARTITION BY user_id, item_id) AS n_ratings
    FROM valid_ratings) WHERE rn_ = 1
)"""
