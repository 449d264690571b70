"""Merging rating batches into a table, with made-up ratings."""

import datetime
import random
import uuid

from tessera.operators.upsert import RatingsTable
from tessera.plans import rating_jobs, text_jobs
from tessera.sources.points import parse_points
from tessera.sources.tables import SCHEMAS, read_table

DAY = datetime.datetime(2026, 3, 1)


def _batch(spark, batch, line, sent, received):
    at = lambda h: DAY + datetime.timedelta(hours=h)
    return spark.createDataFrame([(batch, 1, line, at(sent), at(received))], SCHEMAS["rating_lines"])


def test_replays_late_rows_and_restarts(spark, tmp_path):
    root = str(tmp_path / uuid.uuid4().hex)
    RatingsTable(spark, root).merge(_batch(spark, 1, "5,1001,4", 10, 10))
    RatingsTable(spark, root).merge(_batch(spark, 2, "5,1001,2", 3, 12))
    RatingsTable(spark, root).merge(_batch(spark, 1, "5,1001,4", 10, 10))
    row, = RatingsTable(spark, root).read().collect()
    assert (row.rating, row.rated_at, row.n_ratings) == (4.0, DAY + datetime.timedelta(hours=10), 2)


def test_a_merge_that_stopped_does_not_count(spark, tmp_path):
    root = str(tmp_path / uuid.uuid4().hex)
    table = RatingsTable(spark, root)
    table.merge(_batch(spark, 1, "5,1001,4", 10, 10))
    version, folder = table._latest()
    spark.read.parquet(f"{folder}/ratings").write.parquet(f"{root}/unfinished/ratings")
    assert RatingsTable(spark, root)._latest() == (version, folder)
    table.merge(_batch(spark, 2, "6,1001,3", 11, 11))
    assert table.read().count() == 2


def test_any_order_of_batches_gives_the_whole_feed(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "rating_lines")
    ids = sorted(r.batch_id for r in raw.select("batch_id").distinct().collect())
    random.Random(4).shuffle(ids)
    table = RatingsTable(spark, str(tmp_path / uuid.uuid4().hex))
    for part in (ids[::2], ids[1::2], ids[:3]):
        table.merge(raw.where(raw.batch_id.isin(part)))
    whole = rating_jobs.merge_rating_batches(spark, sf001)
    assert sorted(map(str, table.read().collect())) == sorted(map(str, whole.collect()))


def test_numbers_do_not_end_in_line_breaks(spark):
    rows = [(1, i, line) for i, line in enumerate(["0.1 0.2", "0.1 0.2\r", "0.1\n 0.2", "0.1 0.2\n"])]
    lines = spark.createDataFrame(rows, "dataset_id BIGINT, line_no BIGINT, line STRING")
    files = spark.createDataFrame([(1, 2, 2)], "dataset_id BIGINT, dims INT, k_hint INT")
    assert [r.valid for r in parse_points(lines, files).orderBy("line_no").collect()] == [True, False, False, False]


def test_corpus_table_types_and_dropped_rows(spark, sf001):
    table = text_jobs.ingest_text_lines(spark, sf001)
    assert dict(table.dtypes)["book_id"] == "bigint"
    n_raw = read_table(spark, sf001, "text_lines").count()
    assert text_jobs.dropped_repeats(table).first()[0] == n_raw - table.count() > 0
