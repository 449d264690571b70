"""Set similarity join, components, global index and sketches against brute force."""

import random
import uuid

from pyspark.sql import functions as F

from tessera.functions.text import shingle_array, shingle_set
from tessera.operators.components import connected_components
from tessera.operators.indexing import with_global_index
from tessera.operators.sketches import heavy_hitters


def _brute(sets, t):
    out = {}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            A, B = sets[a], sets[b]
            if not A or not B:
                continue
            c = len(A & B)
            j = c / len(A | B)
            if j >= t:
                out[(a, b)] = (c, j)
    return out


def test_text_pair_cases(spark):
    cases = [("abcd", "bcde", 2, 0.5), ("abab", "baba", 2, 1.0), ("ABC", "abc", 2, 0.0),
             ("ab", "abc", 3, 0.0), ("ab", "ab", 3, None)]
    for a, b, w, want in cases:
        df = spark.createDataFrame([(a, b)], "a STRING, b STRING")
        A, B = shingle_set(F.col("a"), w), shingle_set(F.col("b"), w)
        union = F.size(F.array_union(A, B))
        j = df.select(F.when(union > 0, F.size(F.array_intersect(A, B)) / union).alias("j")).first().j
        assert j == want, (a, b, w)


def test_shingles_rebuild_the_text(spark):
    text = "Grüße, 👋 dear\tfriend! ok"
    df = spark.createDataFrame([(text,), ("short",), (None,)], "t STRING")
    rows = df.select(shingle_array(F.col("t"), 9).alias("s")).collect()
    s = rows[0].s
    assert len(s) == len(text) - 8 and all(len(x) == 9 for x in s)
    assert "".join(x[0] for x in s) + s[-1][1:] == text
    assert rows[1].s == [] and rows[2].s == []


def test_components_equal_union_find(spark, tmp_path):
    rnd = random.Random(2)
    edges = [(rnd.randrange(80), rnd.randrange(80)) for _ in range(70)] + [(i, i + 1) for i in range(100, 130)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in edges:
        if a != b:
            parent[find(a)] = find(b)
    comps = {}
    for v in list(parent):
        comps.setdefault(find(v), []).append(v)
    want = {v: min(c) for c in comps.values() for v in c if len(c) > 1}
    df = spark.createDataFrame(edges, "src BIGINT, dst BIGINT")
    got = {r.vertex: r.label for r in connected_components(df, str(tmp_path / uuid.uuid4().hex)).collect()}
    assert got == want


def test_global_index_is_gapless_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    for parts in (1, 7):
        got = with_global_index(df, [F.col("k").desc()], "idx", num_partitions=parts).collect()
        assert sorted((r.idx, r.k) for r in got) == [(i, 4999 - i) for i in range(5000)]


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(9)
    words = [f"w{min(int(rnd.paretovariate(1.1)), 5000)}" for _ in range(60000)]
    df = spark.createDataFrame([(w,) for w in words], "token STRING").repartition(6)
    got = {r.word: r.n_approx for r in heavy_hitters(df, "token", 0.001).collect()}
    T = len(words)
    true = {}
    for w in words:
        true[w] = true.get(w, 0) + 1
    assert got == {w: n for w, n in true.items() if n >= 0.001 * T}
