"""Normalization, tokens and the word-statistics tie rules on small built rows."""

from pyspark.sql import functions as F

from tessera.operators import words as W
from tessera.sources.corpus import current_lines


def _tokens(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_no BIGINT, line STRING")
    toks = W.tokens(W.normalized_lines(df), ["line_no"]).orderBy("line_no", "pos").collect()
    out = {}
    for r in toks:
        out.setdefault(r.line_no, []).append(r.token)
    return [out.get(i, []) for i in range(len(lines))]


def test_normalize_and_tokenize_edge_cases(spark):
    lines = ["Hi !", "\t A  b \t", "a\tb", "It's well-known", "café", "", "!!!", None,
             " Wald, ", "Ka​se", "Kelvin İstanbul"]
    got = _tokens(spark, lines)
    assert got[0] == ["hi", ""]
    assert got[1] == ["a", "", "b"]
    assert got[2] == ["ab"]
    assert got[3] == ["its", "wellknown"]
    assert got[4] == ["caf"]
    assert got[5] == [""]
    assert got[6] == [""]
    assert got[7] == []
    assert got[8] == ["wald"]
    assert got[9] == ["kase"]
    assert got[10] == ["kelvin", "istanbul"]


def test_current_line_prefers_earliest_then_least_line_nulls_last(spark):
    import datetime as dt
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [(1, 1, "b", t0), (1, 1, "a", t0), (1, 1, None, t0), (1, 1, "0", t1),
            (1, 2, None, t0), (1, 2, "z", t0), (1, 3, None, t0)]
    raw = spark.createDataFrame(rows, "book_id BIGINT, line_no BIGINT, line STRING, ingested_at TIMESTAMP_NTZ")
    cur = {(r.book_id, r.line_no): r.line for r in current_lines(raw).collect()}
    assert cur == {(1, 1): "a", (1, 2): "z", (1, 3): None}


def _counts(spark, pairs):
    return spark.createDataFrame(pairs, "word STRING, n BIGINT")


def test_report_tie_rules(spark):
    tokens = "river stone cloud river tree cloud a ab abc lantern".split()
    counts = W.word_counts(spark.createDataFrame([(t,) for t in tokens], "token STRING"))
    stats = W.count_stats(counts).first()
    assert (stats.n_tokens, stats.n_words) == (10, 8)
    # Count ties go to the later word.
    assert [r.word for r in W.top_words(counts, 5).orderBy("rank").collect()] == ["river", "cloud", "tree", "stone", "lantern"]
    longest = W.longest_of_top(counts, 5).first()
    assert (longest.word, longest.length) == ("lantern", 7)
    assert W.most_frequent_of_shortest(counts, 10).first().n == 2


def test_only_empty_word_and_no_tokens(spark):
    counts = _counts(spark, [("", 3)])
    assert tuple(W.longest_of_top(counts, 5).first()) == ("", 0, 3)
    empty = spark.createDataFrame([], "word STRING, n BIGINT")
    assert W.count_stats(empty).count() == 0
    assert W.frequency_report(empty).count() == 0


def test_ngrams_stay_within_lines(spark):
    df = spark.createDataFrame([(1, "a b c d"), (2, "x  y"), (3, "p q"), (4, None)], "line_no BIGINT, norm STRING")
    grams = sorted(r.gram for r in W.ngrams(df, ["line_no"], 3).collect())
    assert grams == ["a b c", "b c d", "x  y"]
