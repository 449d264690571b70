"""Find benchmark passages inside documents with a prefix-filtered set join.

A benchmark item is cut into windows of ``window`` consecutive words; an item
with fewer words is one window.  A document that contains a window contains its
rarest word, so that word alone is the prefix a containment join has to look up:

1. count the benchmark's words over all documents and key each window by its
   rarest one;
2. scan the documents once and keep the places where a key may occur, with the
   words around them.  The scan carries a bitmap of fixed size, whatever the size
   of the benchmark;
3. join places and windows by key, drop those whose window would cross either end
   of the document, and compare all the window's words.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tokens import ALPHANUMERIC, lists, per_block, signed, words_of
from tessera.session import scratch_path, table_path, write_state

BITMAP_BITS = 20


def _hashed_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = words_of(batch.column("text"), ALPHANUMERIC)
    return pa.record_batch({"item_id": batch.column("item_id"), "words": lists(signed(words.hashes), words.offsets)})


def _bitmap(keys: DataFrame, column: str) -> np.ndarray:
    """Which of 2**BITMAP_BITS buckets hold a key; never more rows than buckets."""
    buckets = keys.select(F.col(column).bitwiseAND(F.lit((1 << BITMAP_BITS) - 1)).alias("b")).distinct().toPandas()
    marks = np.zeros(1 << BITMAP_BITS, bool)
    marks[buckets["b"].to_numpy(np.int64)] = True
    return marks


def _marked(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    return np.flatnonzero(marks[(hashes & np.uint64((1 << BITMAP_BITS) - 1)).astype(np.int64)])


def _windows(items: DataFrame, docs: DataFrame, window: int, path: str) -> DataFrame:
    """item_id, words, key, at: each window once per item, with its rarest word and that word's place."""
    spark = items.sparkSession
    hashed = (items.select("item_id", "text")
              .mapInArrow(per_block(_hashed_words), "item_id long, words array<long>"))
    last = F.greatest(F.size("words") - window, F.lit(0))
    windows = (hashed.where(F.size("words") > 0)
               .select("item_id", F.explode(F.transform(F.sequence(F.lit(0), last),
                                                        lambda i: F.slice("words", i + 1, window))).alias("words"))
               .distinct())
    write_state(windows, f"{path}/windows")
    windows = spark.read.parquet(f"{path}/windows")
    vocabulary = windows.select(F.explode("words").alias("word")).distinct()
    marks = spark.sparkContext.broadcast(_bitmap(vocabulary, "word"))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes = words_of(batch.column("text"), ALPHANUMERIC).hashes
        found, n = np.unique(hashes[_marked(hashes, marks.value)], return_counts=True)
        return pa.record_batch({"word": pa.array(signed(found)), "n": pa.array(n)})

    counts = docs.select("text").mapInArrow(per_block(count), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    rarity = vocabulary.join(counts, "word", "left").select("word", F.coalesce("n", F.lit(0)).alias("n"))
    placed = windows.select("item_id", "words", F.posexplode("words").alias("at", "word"))
    rarest = F.min(F.struct("n", "word", "at")).alias("key")
    keyed = placed.join(rarity, "word").groupBy("item_id", "words").agg(rarest)
    write_state(keyed.select("item_id", "words", F.col("key.word").alias("key"), F.col("key.at").alias("at")), f"{path}/keyed")
    return spark.read.parquet(f"{path}/keyed")


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """One row per row of ``docs``: how many of its words lie inside benchmark windows.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other
    columns are ignored.  Null and empty texts have no words and no hits; items without words are
    ignored; words of items without an id are hit too, but such items have no part in ``n_items`` and ``items_sha256``;
    repeated rows each get their own result; without items nothing is hit.  ``items_sha256`` is the digest of the item ids, sorted as strings and joined
    by commas (of the empty string if there are none).
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "decontaminate")
    docs = docs.select("doc_id", "text")
    windows = _windows(items, docs, window, path)
    marks = spark.sparkContext.broadcast(_bitmap(windows, "key"))
    around = np.arange(1 - window, window)

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = words_of(batch.column("text"), ALPHANUMERIC)
        places = _marked(words.hashes, marks.value)
        near = signed(words.hashes)[np.clip(places[:, None] + around, 0, max(0, len(words.hashes) - 1))] if len(places) else np.zeros((0, len(around)), np.int64)
        owner = np.searchsorted(words.offsets, places, "right") - 1
        found = pa.StructArray.from_arrays(
            [pa.array(places - words.offsets[owner]), lists(near.ravel(), np.arange(len(places) + 1) * len(around))], ["place", "near"])
        offsets = pa.array(np.searchsorted(places, words.offsets).astype(np.int32))
        return pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(np.diff(words.offsets)),
                                "found": pa.ListArray.from_arrays(offsets, found)})

    scanned = (docs.mapInArrow(per_block(scan), "doc_id long, n_words long, found array<struct<place: long, near: array<long>>>")
               .withColumn("row", F.monotonically_increasing_id()))
    write_state(scanned, f"{path}/scanned")
    scanned = spark.read.parquet(f"{path}/scanned")

    places = scanned.select("row", "n_words", F.explode("found").alias("f")).select("row", "n_words", "f.*", F.col("f.near")[window - 1].alias("key"))
    start, size = F.col("place") - F.col("at"), F.size("words")
    hits = (places.join(windows, "key")
            .where((start >= 0) & (start + size <= F.col("n_words")))
            .where(F.slice("near", window - F.col("at"), size) == F.col("words"))
            .select("row", "item_id", start.alias("start"), (start + size).alias("stop")))
    earlier = Window.partitionBy("row").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    new_words = F.greatest(F.lit(0), F.col("stop") - F.greatest("start", F.coalesce("reached", "start")))
    names = F.array_sort(F.collect_set(F.col("item_id").cast("string")))
    totals = (hits.withColumn("reached", F.max("stop").over(earlier))
              .groupBy("row").agg(F.sum(new_words).alias("n_hit"), names.alias("items")))
    items_hit = F.coalesce("items", F.array().cast("array<string>"))
    return (scanned.select("row", "doc_id", "n_words").join(totals, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.size(items_hit).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items_hit, ",").cast("binary"), 256).alias("items_sha256"),
                    F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated")))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark table's passages."""
    return contamination(spark.read.parquet(table_path(tables_dir, "documents")),
                         spark.read.parquet(table_path(tables_dir, "benchmark")))
