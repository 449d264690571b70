"""Rating and point line parsers on made-up lines, malformed ones included."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.sources import points as P
from tessera.sources import ratings as R


def test_rating_line_rules(spark):
    cases = {
        "12,1001,4": (12, 1001, 4.0), " 7 , 1002 ,3.5\r": (7, 1002, 3.5), "12.0,1003,5": (12, 1003, 5.0),
        "+3,4,1": (3, 4, 1.0), "user,item,rating": None, "": None, "1,2": None, "1,2,3,4": None,
        "1;2;3": None, "user12,2,3": None, ",2,3": None, "1,2,0": None, "1,2,6": None, "1,2,-1": None,
        "1,2,nan": None, "1,2,4,5": None, "1.5,2,3": None, "2147483648,2,3": None, "2147483647,2,3": (2147483647, 2, 3.0),
        "0,2,3": None, "1,2,5.": None, "1,2,.5": None,
    }
    rows = [(1, i, line) for i, line in enumerate(cases)]
    df = spark.createDataFrame(rows, "batch_id BIGINT, line_no INT, line STRING")
    got = {r.line: (r.user_id, r.item_id, r.rating) if r.valid else None
           for r in R.parse_lines(df).collect()}
    assert got == cases


def test_replayed_batch_counts_once_and_latest_wins(spark):
    t = lambda d, h=0: dt.datetime(2026, 3, d, h)
    rows = [  # batch, line_no, line, sent_at, received_at
        (1, 1, "5,10,2", t(1), t(2)), (1, 1, "5,10,2", t(1), t(9)),   # replay
        (2, 1, "5,10,4", t(3), t(4)),                                  # newer rating
        (3, 1, "5,10,1", t(2), t(20)),                                 # late and older
        (4, 1, "5,11,3", None, t(5)), (5, 1, "5,11,2", t(1), t(6)),    # null sent_at is lowest
    ]
    raw = spark.createDataFrame(rows, "batch_id BIGINT, line_no INT, line STRING, sent_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ")
    cur = {(r.user_id, r.item_id): (r.rating, r.n_ratings)
           for r in R.current_ratings(R.valid_ratings(raw)).collect()}
    assert cur == {(5, 10): (4.0, 3), (5, 11): (2.0, 2)}


def test_point_line_rules(spark):
    cases = {"0.5 -0.25": [0.5, -0.25], "+1e-3 .5": [0.001, 0.5], "-3.181819e-01 2": [-0.3181819, 2.0],
             "0.5  0.25": None, "0.5 0.25 ": None, "0.5\t0.25": None, "nan 0.1": None, "0,5 0.1": None,
             "x y": None, "0.1": None, "0.1 0.2 0.3": None, "": None, "1. 2": None, "1e999 0": None}
    rows = [(1, i, line) for i, line in enumerate(cases)] + [(1, 99, None), (2, 1, "0.1 0.2")]
    lines = spark.createDataFrame(rows, "dataset_id BIGINT, line_no BIGINT, line STRING")
    cat = spark.createDataFrame([(1, 2, 3)], "dataset_id BIGINT, dims INT, k_hint INT")
    got = {(r.dataset_id, r.line): (list(r.vec) if r.valid else None)
           for r in P.parse_points(lines, cat).collect()}
    for line, want in cases.items():
        assert got[(1, line)] == want, line
    assert got[(1, None)] is None
    assert got[(2, "0.1 0.2")] is None  # no declared width


def test_point_text_round_trip(spark, tmp_path):
    import random
    rnd = random.Random(7)
    vecs = [[rnd.uniform(-1, 1) for _ in range(3)] for _ in range(50)] + [[1e-7, -0.0, 5e-324]]
    pts = spark.createDataFrame([(1 + i % 2, i, v) for i, v in enumerate(vecs)],
                                "dataset_id BIGINT, line_no BIGINT, vec ARRAY<DOUBLE>")
    out = str(tmp_path / "files")
    P.write_point_files(pts, out)
    back = P.read_point_files(spark, out).collect()
    assert sorted((r.dataset_id, tuple(r.vec)) for r in back) == \
        sorted((1 + i % 2, tuple(v)) for i, v in enumerate(vecs))
    text = P.point_text(pts).collect()
    assert all("  " not in r.text and r.text == r.text.strip() for r in text)
