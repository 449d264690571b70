"""Streaming jobs equal their batch counterparts and survive a restart."""

import datetime as dt
import os
import uuid
from tessera.sources.corpus import current_lines
from tessera.operators import words as W
from tessera.streaming import words as streamed_words
from tessera.streaming.words import stream_revised_word_counts, stream_word_counts


def _land(spark, df, folder, name, stamp):
    path = os.path.join(folder, name)
    df.coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            os.rename(os.path.join(path, f), os.path.join(folder, f"{name}.parquet"))
            os.utime(os.path.join(folder, f"{name}.parquet"), (stamp, stamp))


def test_word_counts_stream_survives_restart(spark, tmp_path):
    t = lambda d: dt.datetime(2026, 1, d)
    schema = "book_id BIGINT, line_no BIGINT, line STRING, ingested_at TIMESTAMP_NTZ"
    # Made-up lines; (1, 1) is re-ingested later with other text, (1, 2) repeated exactly.
    part1 = [(1, 1, "The cat, the hat", t(1)), (1, 2, "A  b", t(1)), (2, 1, None, t(1))]
    part2 = [(1, 2, "A  b", t(1)), (1, 1, "dog dog", t(5)), (2, 2, "", t(6)), (1, 3, "Wald, wald!", t(6))]
    land = str(tmp_path / "landing")
    os.makedirs(land)
    base = str(tmp_path / uuid.uuid4().hex)
    _land(spark, spark.createDataFrame(part1, schema), land, "f1", 1_700_000_000)
    stream_word_counts(spark, land, f"{base}/deltas", f"{base}/ck")
    _land(spark, spark.createDataFrame(part2, schema), land, "f2", 1_700_000_100)
    got = stream_word_counts(spark, land, f"{base}/deltas", f"{base}/ck")  # a restart
    raw = spark.createDataFrame(part1 + part2, schema)
    want = W.word_counts(W.tokens(W.normalized_lines(current_lines(raw).select("book_id", "line_no", "line")),
                                  ["book_id", "line_no"]))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_revised_word_counts_follow_corrections(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streamed_words, "TOTAL_EVERY", 2)
    t = lambda d: dt.datetime(2026, 1, d)
    # Made-up lines: later versions, an older one that comes late, exact repeats, a tie, and a line that becomes null.
    parts = [[(1, 1, "cat hat", t(1)), (1, 2, "a  b", t(3)), (2, 1, None, t(1)), (1, 9000, "end", t(1))],
             [(1, 1, "dog dog", t(5)), (1, 2, "older", t(2)), (2, 1, "now here", t(2))],
             [(1, 1, "dog dog", t(5)), (1, 1, "eel", t(5)), (1, 9000, None, t(4)), (3, 1, "", t(1))],
             [(1, 1, "cat", t(4)), (3, 1, "hat", t(2)), (3, 1, "cat cat", t(3))]]
    schema, land, base = "book_id BIGINT, line_no BIGINT, line STRING, ingested_at TIMESTAMP_NTZ", str(tmp_path / "landing"), str(tmp_path / "state")
    os.makedirs(land)
    latest = {}
    for i, part in enumerate(parts):
        _land(spark, spark.createDataFrame(part, schema), land, f"f{i}", 1_700_000_000 + i)
        if i in (1, 3):  # the second run is a restart
            got = stream_revised_word_counts(spark, land, base, f"{base}/checkpoint")
        for book, line_no, line, at in part:
            latest[book, line_no] = max(latest.get((book, line_no), (at, "")), (at, line or ""))
        if i in (1, 3):
            want = {}
            for (book, line_no), (_, line) in latest.items():
                for word in line.split(" ") if line or book == 3 else []:
                    want[word] = want.get(word, 0) + 1
            assert {r["word"]: r["n"] for r in got.collect()} == want
