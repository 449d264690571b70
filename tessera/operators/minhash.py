"""Approximate Jaccard similarity search with banded MinHash.

Each set gets ``bands * rows`` min-hashes: hash function i maps an element
to ``xxhash64(i, element)``, and the set's i-th min-hash is the least
value over its elements.  All of it is one hash aggregation of plain
column expressions (compiled, with map-side partial minima), one row per
(set, element) in and one row per set out.

Sets sharing all ``rows`` min-hashes of any band become candidates: a pair
of similarity s is a candidate with probability 1 - (1 - s^rows)^bands
(with 16 x 8: 0.9999 at s = 0.9, 0.06 at s = 0.5).  Candidates are scored
by the fraction of agreeing min-hashes, an estimate of s with standard
deviation sqrt(s(1 - s) / (bands * rows)).  Only candidate pairs are ever
formed; exact copies share every band, so they pair as they must.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


_CHUNK = 32  # aggregates per stage, kept under Spark's whole-stage codegen field limit


def signatures(sets: DataFrame, id_col: str, elems_col: str, n_hashes: int, seed: int = 1) -> DataFrame:
    """id, sig ARRAY<BIGINT> of ``n_hashes`` min-hashes; empty sets are dropped.

    The hash functions are aggregated in chunks so each aggregation stays
    within whole-stage code generation; the chunks join on the set id.
    """
    elems = sets.select(F.col(id_col).alias("id"), F.explode(elems_col).alias("e"))
    elems = elems.select("id", F.xxhash64("e").alias("e"))
    parts = []
    for start in range(0, n_hashes, _CHUNK):
        idx = range(start, min(start + _CHUNK, n_hashes))
        mins = [F.min(F.xxhash64(F.lit(seed * 100003 + i), F.col("e"))).alias(f"h{i}") for i in idx]
        parts.append(elems.groupBy("id").agg(*mins))
    per_set = parts[0]
    for p in parts[1:]:
        per_set = per_set.join(p, "id")
    return per_set.select("id", F.array(*[F.col(f"h{i}") for i in range(n_hashes)]).alias("sig"))


def similar_pairs(sets: DataFrame, id_col: str, elems_col: str, min_estimate: float,
                  bands: int = 16, rows: int = 8, seed: int = 1) -> DataFrame:
    """id_a < id_b, est_jaccard for candidate pairs whose estimate reaches ``min_estimate``."""
    n = bands * rows
    sig = signatures(sets, id_col, elems_col, n, seed).persist()
    band_keys = F.array(*[F.xxhash64(*[F.col("sig")[j * rows + r] for r in range(rows)])
                          for j in range(bands)])
    keys = sig.select("id", F.posexplode(band_keys).alias("band", "key"))
    a, b = keys.alias("a"), keys.alias("b")
    cand = (a.hint("merge").join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key")))
             .where(F.col("a.id") < F.col("b.id"))
             .select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")).distinct())
    sa = sig.select(F.col("id").alias("id_a"), F.col("sig").alias("sig_a"))
    sb = sig.select(F.col("id").alias("id_b"), F.col("sig").alias("sig_b"))
    agree = F.size(F.filter(F.zip_with("sig_a", "sig_b", lambda x, y: x == y), lambda t: t))
    scored = cand.join(sa, "id_a").join(sb, "id_b").select(
        "id_a", "id_b", (agree / F.lit(float(n))).alias("est_jaccard"))
    return scored.where(F.col("est_jaccard") >= min_estimate)
