"""Language identification by rank order of character n-grams.

A profile lists a language's most frequent n-grams (one to three characters, word
edges included) by rank.  A document's own most frequent n-grams are ranked the same
way and compared with each profile: every n-gram adds how far it is out of place, or
the full profile length if the profile lacks it.  The nearest profile wins.

Letters are folded onto 31 codes (a-z on their own, others by code point), so an n-gram is
a number below 2**15 and counting is a single ``bincount``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tokens import text_blocks
from tessera.session import table_path

PROFILE_GRAMS = 400
GRAMS = 1 << 15
UNDETERMINED = "und"


@cache
def _letter_codes() -> np.ndarray:
    """A code from 1 to 31 for each letter of Unicode, 0 for everything else."""
    points = np.arange(0x110000)
    letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    codes = np.where(letters, 27 + points % 5, 0)
    codes[97:123] = np.arange(1, 27)
    return codes.astype(np.int64)


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often each n-gram occurs in a text; None if it has no letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    codes = _letter_codes()[points]
    if not codes.any():
        return None
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    pairs = codes[:-1] * 32 + codes[1:]
    triples = pairs[:-1] * 32 + codes[2:]
    return np.bincount(np.concatenate([codes[codes > 0], pairs[pairs >= 32], triples[(triples >= 1024) | (codes[1:-1] > 0)]]), minlength=GRAMS)


def ranked(counts: np.ndarray, size: int = PROFILE_GRAMS) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties to the smaller code."""
    found = np.flatnonzero(counts)
    return found[np.argsort(-counts[found], kind="stable")][:size]


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """A ranked profile for each non-null ``lang`` of ``docs``, from all its texts."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(GRAMS, np.int64))
                for lang, text in zip(block.column("lang").to_pylist(), block.column("text").to_pylist()):
                    if (counts := gram_counts(text)) is not None:
                        sums[lang] += counts
                for lang, total in sums.items():
                    grams = np.flatnonzero(total)
                    yield pa.record_batch({"lang": pa.array([lang] * len(grams), pa.string()), "gram": pa.array(grams), "n": pa.array(total[grams])})

    counts = (docs.where("lang is not null").select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    best = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE_GRAMS)
    profiles: dict[str, np.ndarray] = {}
    for lang, rows in best.toPandas().sort_values(["lang", "rank"]).groupby("lang"):
        profiles[lang] = rows["gram"].to_numpy(np.int64)
    return profiles


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1: how far ahead the language is) for each row.

    ``profiles`` holds PROFILE_GRAMS numbers per language.  A null text, one without letters,
    or an empty set of profiles gives ``und`` with score 0.  Ties go to the language
    that sorts first.  Repeated rows are predicted alike; other columns are ignored.
    """
    names = sorted(profiles)
    places = np.full((len(names), GRAMS), PROFILE_GRAMS, np.int64)
    for row, name in zip(places, names):
        row[profiles[name]] = np.arange(len(profiles[name]))
    shared = docs.sparkSession.sparkContext.broadcast(places)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                found, scores = [], []
                for text in block.column("text").to_pylist():
                    counts = gram_counts(text) if names else None
                    if counts is None:
                        found.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    grams = ranked(counts)
                    place = shared.value[:, grams]
                    away = np.where(place < PROFILE_GRAMS, np.abs(place - np.arange(len(grams))), PROFILE_GRAMS).sum(axis=1)
                    best = int(np.argmin(away))
                    second = np.min(np.delete(away, best), initial=PROFILE_GRAMS * len(grams))
                    found.append(names[best])
                    scores.append(float(1 - away[best] / (away[best] + second)) if second else 0.5)
                yield pa.record_batch({"doc_id": block.column("doc_id"), "lang_pred": pa.array(found, pa.string()), "score": pa.array(scores, pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out of learning."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
