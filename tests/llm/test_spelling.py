"""Spelling variants against a comparison of all pairs."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tessera.llm.spelling import Block, document_spellings, document_words, near_pairs, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(counts):
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if abs(len(w) - len(word)) < 2 and one_edit(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 10 * n else None
        rows[word] = [form, n, len(near), counts.get(form)]
    for word in rows:
        root = word
        while rows[root][0]:
            root = rows[root][0]
        rows[word].insert(1, root)
    return {w: tuple(r) for w, r in rows.items()}


def words_in(documents):
    counts = Counter()
    for doc_id, text in documents:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            check = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if check % 31 == 0:
                run = run[:check % len(run)] + run[check % len(run) + 1:]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


def found(frame):
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in frame.collect()}


def test_registered_query_equals_all_pairs(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    want = variants(words_in(documents))
    assert found(document_spellings(spark, sf001)) == want
    assert sum(r[0] is not None for r in want.values()) > 3


@pytest.mark.parametrize("groups", [2, 5, 7])
def test_any_number_of_letter_classes_gives_the_same(spark, groups):
    rng = random.Random(groups)
    counts = {"".join(rng.choice("abcéÿ") for _ in range(rng.choice([7, 7, 8, 9]))): 10 ** rng.randint(1, 6) for _ in range(400)}
    counts |= {"a" * 3000: 5, "a" * 3001: 50, "a" * 2999 + "b": 700, "a" * 2998 + "ba": 9}
    frame = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    assert found(spelling_variants(frame, groups)) == variants(counts)


def test_near_pairs_of_anagrams():
    rows = lambda *words: Block(np.array([list(w.encode("latin-1")) for w in words], np.uint8))
    i, j = near_pairs(rows("abcdefg", "gfedcba"), rows("abcdefh", "abcdegf", "abcdefg"))
    assert list(zip(i, j)) == [(0, 0)]
    i, j = near_pairs(rows("aabbccd"), rows("aabbccdd", "aabbcdce", "xaabbccd", "abbccdaz"))
    assert list(j) == [0, 2]


def test_words_of_odd_documents(spark):
    rows = [(1, None, 3), (2, "", 3), (None, "Ärgerlich ärgerlich, ÀRGERLICH", 3), (5, "OVERCOATS overcoats×overcoats short", 3), (5, "OVERCOATS overcoats", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    assert {r["word"]: r["n"] for r in document_words(docs).collect()} == words_in([(r[0], r[1]) for r in rows])
    assert found(spelling_variants(document_words(docs.limit(0)))) == {}
