"""Clusters of texts by their words, against dense vectors in NumPy."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from tessera.operators.text_clusters import cluster_texts, word_vectors
from tessera.plans import text_jobs


def dense_clusters(counts, texts, k, max_iter=20):
    """Text to (cluster, similarity) by plain loops over dense vectors."""
    words = sorted({w for _, w, _ in counts})
    n = {t: np.zeros(len(words)) for t, _, _ in counts}
    for t, w, c in counts:
        n[t][words.index(w)] = c
    weights = np.log(texts / sum((v > 0).astype(float) for v in n.values()))
    vectors = {t: v * weights / np.linalg.norm(v * weights) for t, v in n.items() if (v * weights).any()}
    centres = []
    for t in sorted(vectors, key=lambda t: (hashlib.md5(f"1:{t}".encode()).hexdigest(), t)):
        if len(centres) < k and not any(np.allclose(vectors[t], c, atol=1e-12) for c in centres):
            centres.append(vectors[t])
    before = None
    for _ in range(max_iter):
        products = {t: np.array([v @ c for c in centres]) for t, v in vectors.items()}
        now = {t: int(np.argmax(p.round(12))) for t, p in products.items()}
        if now == before:
            break
        before = now
        for i in set(now.values()):
            total = sum(vectors[t] for t in vectors if now[t] == i)
            last, centres[i] = centres[i], total / np.linalg.norm(total)
    return {t: (now[t], products[t].max()) for t in vectors}


def check(rows, want):
    assert {r[0]: r[1] for r in rows} == {t: c for t, (c, _) in want.items()}
    assert all(abs(r[2] - want[r[0]][1]) < 1e-9 and 0 <= r[2] <= 1 for r in rows)


def test_built_texts(spark, tmp_path):
    # Texts 1 and 2 have the same words in proportion, 7 has only a word of every text.
    texts = {1: "aab", 2: "aaaabb", 3: "abb", 4: "ccd", 5: "cdd", 6: "eef", 7: ""}
    counts = [(t, w, (s + "z").count(w)) for t, s in texts.items() for w in set(s + "z")]
    for k in (3, 10):
        table = spark.createDataFrame(counts, "book_id LONG, word STRING, n LONG")
        vectors = word_vectors(table, "book_id", spark.range(1).select(F.lit(7).alias("texts")))
        check(cluster_texts(vectors, "book_id", k, str(tmp_path / str(k))).collect(), dense_clusters(counts, 7, k))
    assert cluster_texts(vectors.where("false"), "book_id", 3, str(tmp_path / "none")).count() == 0


def test_books(spark, sf001):
    tokens = text_jobs.corpus_tokens(spark, sf001).where("token <> ''")
    counts = [tuple(r) for r in tokens.groupBy("book_id", "token").count().collect()]
    books = text_jobs.read_table(spark, sf001, "text_lines").select("book_id").distinct().count()
    check(text_jobs.book_word_clusters(spark, sf001).collect(), dense_clusters(counts, books, 4))
