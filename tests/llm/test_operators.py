"""Corpus operators against brute force on small made-up texts, odd rows included."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import decontaminate, html_text, language, language_model, licenses, mixing, near_duplicates, neighbours, sharding, toxicity

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "sha", "dor", "vil", "pe", "gru")]
DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, size INT, row INT, score STRING"


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _docs(spark, texts, langs=None, sources=None):
    """Documents with columns that clash with names the operators use themselves."""
    rows = [(i, t, (langs or {}).get(i), (sources or {}).get(i), 7, 7, "x") for i, t in texts]
    return spark.createDataFrame(rows, DOCS).repartition(3)


ODD = [(900, None), (901, ""), (902, " \t\n"), (903, "ka"), (None, "no id here at all"), (904, "same row"), (904, "same row")]


def _groups(texts, width, percent):
    """Components by comparing all pairs."""
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                n = len(sets[a] & sets[b])
                if n and 100 * n >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {i: (len(s), root[i]) for i, s in sets.items()}


@pytest.mark.parametrize("small_blocks", [False, True])
def test_near_duplicate_groups(spark, monkeypatch, small_blocks):
    if small_blocks:  # every group is split, so the way for unbounded groups is used
        monkeypatch.setattr(near_duplicates, "NODE_ROWS", 6)
        monkeypatch.setattr(near_duplicates, "MORE_LEVELS", 2)
        monkeypatch.setattr(near_duplicates, "GROUP_SHINGLES", 400)
    rng = random.Random(3)
    texts = [(i, _text(rng, rng.randint(1, 90))) for i in range(60)]
    base = _text(rng, 80).split()
    for i in range(60, 100):
        words = list(base)
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(80)] = rng.choice(WORDS)
        texts.append((i, " ".join(words)))
    texts += [(200, texts[0][1].upper()), (201, texts[0][1])] + [x for x in ODD if x[0] is not None]
    got = near_duplicates.near_duplicate_groups(_docs(spark, texts), 4, 80).collect()
    want = _groups(texts, 4, 80)
    assert len(got) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_without_ids_or_rows(spark):
    got = near_duplicates.near_duplicate_groups(_docs(spark, [(None, "one two three"), (4, "one two three"), (None, "alone")])).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in got) == [("4", "4", True), ("None", "4", False), ("None", "None", True)]
    assert near_duplicates.near_duplicate_groups(_docs(spark, [])).count() == 0


def test_contamination(spark):
    rng = random.Random(5)
    items = [(i, _text(rng, n)) for i, n in enumerate([3, 10, 14, 30])] + [(9, None), (10, ""), (None, "ka lo"), (2, "repeated id with other words")]
    texts = [(i, _text(rng, 200)) for i in range(20)]
    texts += [(30, f"{_text(rng, 5)} {items[2][1].upper()}, {_text(rng, 5)}"), (31, items[3][1] + " " + items[3][1]), (32, items[0][1]), (33, "ka lo")] + ODD
    bench = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    find = lambda t: re.findall("[a-z0-9]+", (t or "").lower())
    windows = {(i, tuple(w[k:k + 10])) for i, t in items if (w := find(t)) for k in range(max(1, len(w) - 9))}
    want = []
    for i, t in texts:
        w, hit, of = find(t), set(), set()
        for item, window in windows:
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    of.add(item)
        names = ",".join(sorted(str(item) for item in of - {None}))
        want.append((str(i), len(w), len(hit), len(of - {None}), hashlib.sha256(names.encode()).hexdigest(), bool(hit)))
    docs = _docs(spark, texts)
    got = [(str(r.doc_id), r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in decontaminate.contamination(docs, bench).collect()]
    assert sorted(got) == sorted(want) and sum(x[-1] for x in want) >= 3
    assert decontaminate.contamination(docs, bench.limit(0)).where("contaminated").count() == 0


@pytest.mark.parametrize("shard_rows", [4096, 60])
def test_neighbours_equal_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", shard_rows)
    rng = np.random.default_rng(2)
    points = np.round(rng.normal(size=(300, 4)), 1)
    points[40:60] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    bad = [(400, None), (401, [0.0] * 4), (402, [1.0, None, 1.0, 1.0]), (403, [float("nan")] * 4), (404, [1.0]), (None, [1.0] * 4)]
    vectors = spark.createDataFrame(rows + bad, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, 10).collect()
    exact = points.astype(np.float32).astype(float)
    for q in range(0, 300, 20):
        away = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        away[q] = np.inf
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == q)
        assert own == [(k + 1, int(i)) for k, i in enumerate(np.lexsort([np.arange(300), away])[:10])]
    assert neighbours.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_main_text(spark):
    page = ("<html><head><title>T</title><script>var a='</p><p>no</p>'</script></head><body><nav><ul><li><a href=x>Home page</a></ul></nav>"
            "<div class='cookie-notice'>We use cookies on this site for the usual reasons.</div><article><h1>Caf&eacute; &amp; bar</h1>"
            "<p>The first\n paragraph of the article is long enough.<p>Short.<div class='ad'>Buy this now, it is the best of all things.</div>"
            "<p>Last <b>bold</b> words</p></article><aside>Related things</aside><section id=comments><p>First! I am the reader of this.</p></section>"
            "<footer>&copy; nobody</footer>")
    loose = "<body><div><a href=a>one</a> <a href=b>two</a></div><p>" + "this is the text of a page with no article " * 5 + "</p><p>Its end.</p>"
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", loose), (4, "u", loose), (5, "u", "<p")], "page_id INT, url STRING, html STRING")
    got = [(r.page_id, r.text, r.n_chars) for r in html_text.extract_main_text(pages).orderBy("page_id").collect()]
    main = "Café & bar\nThe first paragraph of the article is long enough.\nShort.\nLast bold words"
    assert got[0] == (1, main, len(main)) and got[1] == (2, "", 0) and got[2] == (3, "", 0)
    assert got[3] == got[4] and got[3][1].endswith("no article\nIts end.") and not got[3][1].startswith("one")


def test_main_text_of_plain_pages_and_other_languages():
    english = "this is the text of a page that has no article and it is long enough to be kept by the rules of the first pass"
    header = f"<div class='site-header'>{english}, in the header</div>"
    assert html_text.main_text(f"{header}<div>{english}</div>") == english
    assert html_text.main_text("<article><div class='post-header'><h1>Title</h1></div><p>Some words that lead to it.</p></article>").startswith("Title")
    linked = "Read <a href=x>the whole report of the commission on the state of the rivers</a> here."
    assert "whole report" in html_text.main_text(f"<article><p>{linked}</p><ul><li><a href=y>Another story of this site that you may like</a></li></ul></article>")
    assert "Another story" not in html_text.main_text(f"<article><p>{linked}</p><ul><li><a href=y>Another story of this site that you may like</a></li></ul></article>")
    polish = ("Wczoraj wieczorem mieszkańcy miasta spotkali się nad rzeką, żeby wspólnie posadzić drzewa wzdłuż nowej ścieżki. Burmistrz podziękował "
              "wszystkim i obiecał, że wiosną powstanie tam także plac zabaw dla dzieci.")
    japanese = "昨日の夕方、町の人々は川のそばに集まり、新しい道に沿って木を植えました。町長は皆に感謝し、春には子どものための公園も作ると約束しました。"
    for text in (polish, japanese):
        assert html_text.main_text(f"<ul><li><a href=a>Menu</a></li></ul><div>{text}</div>") == text


def test_main_text_of_broken_markup():
    # Made-up broken pages.
    assert html_text.main_text("<article><![if !IE]>one two<![endif]> three<![oops[ four</article>") == "one two three"
    assert html_text.main_text("<article>one two<a href='") == "one two"
    assert html_text.main_text("<article>" + "<li>x</b>" * 30_000 + "<a " * 30_000).count("x") == 30_000


def test_license_spans(spark):
    apache = licenses.TEMPLATES["Apache-2.0 header"]
    texts = [(1, f"é ka lo. {licenses.TEMPLATES['MIT']}. {licenses.TEMPLATES['MIT']}!"), (2, apache.replace("obtain a copy", "get one").upper()), (3, "the license of the version")] + ODD
    got = {r.doc_id: r.matches for r in licenses.scan_licenses(_docs(spark, texts)).collect()}
    assert [texts[0][1][m["start"]:m["end"]] for m in got[1]] == [licenses.TEMPLATES["MIT"]] * 2
    header = [m for m in got[2] if m["license"] == "Apache-2.0 header"]
    assert len(header) == 1 and 0.9 < header[0]["coverage"] < 1
    assert not got[3] and not got[900] and len(got) == 3 + len(ODD) - 1


def test_language_scores_on_held_out_texts(spark):
    rng = random.Random(1)
    alphabet = {"xx": "abcdef", "yy": "efghij", "zz": "ж д л о"}
    write = lambda lang: " ".join("".join(rng.choice(alphabet[lang]) for _ in range(5)) for _ in range(30))
    langs = {i: rng.choice(sorted(alphabet)) for i in range(90)}
    docs = _docs(spark, [(i, write(lang)) for i, lang in langs.items()] + ODD, langs)
    profiles = language.learn_profiles(docs.where("doc_id % 3 > 0"))
    got = {r.doc_id: r for r in language.identify_languages(docs, profiles).collect()}
    assert sorted(profiles) == ["xx", "yy", "zz"]
    assert all(got[i].lang_pred == langs[i] for i in range(0, 90, 3))
    assert got[900].lang_pred == got[902].lang_pred == "und" and all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in language.identify_languages(docs, {}).collect()} == {"und"}


def test_language_model_base_and_gain(spark):
    rng = random.Random(8)
    texts = [(i, _text(rng, 60)[::1 if i // 4 % 2 else -1]) for i in range(200)] + ODD  # half of them in reversed words
    docs = _docs(spark, texts)
    train = docs.where("coalesce(doc_id, 1) % 4 > 0")
    got = language_model.score_texts(docs, train).collect()
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None]
    counts = {}
    for i, t in texts:
        if (1 if i is None else i) % 4:
            for w in split(t):
                counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    base = lambda t: sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in split(t))
    want = sorted((str(i), len(split(t)), sum(w in counts for w in split(t)), round(base(t), 6)) for i, t in texts)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    held = [r for r in got if r.doc_id is not None and r.doc_id < 200 and r.doc_id % 4 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_learns_word_order(spark):
    """All words end alike, so only the words themselves tell a usual order from a shuffled one."""
    cycle = [f"{a}{b}en" for a in "bdfgk" for b in "aeio"]
    usual = lambda start: [cycle[(start + k) % 20] for k in range(40)]
    shuffled = usual(3)
    random.Random(2).shuffle(shuffled)
    train = _docs(spark, [(i, " ".join([f"x{i}en", *usual(i)])) for i in range(200)])
    got = {r.doc_id: r for r in language_model.score_texts(_docs(spark, [(1, " ".join(usual(3))), (2, " ".join(shuffled))]), train).collect()}
    assert got[1].base_score == pytest.approx(got[2].base_score)
    assert got[1].score > got[2].score + 10


@pytest.mark.parametrize("frequent", [0, 5, 1000])
def test_language_model_sums_to_one(frequent):
    rng = random.Random(9)
    counts = np.array([rng.randint(1, 50) for _ in range(frequent)] + [0.1] * 8 + [3])
    tree = language_model._grow_tree(counts, np.array([i % 4 for i in range(frequent)] + [i % 4 for i in range(8)] + [4]))
    weights = np.random.default_rng(1).normal(size=1 << 12).astype(np.float32)
    leaves = np.arange(len(counts))
    features = np.repeat(np.array([[5], [77], [1234567]], np.uint32), len(leaves), axis=1)
    chance = np.ones(len(leaves))
    for token, side, odds, _ in language_model._decisions(features, leaves, tree, weights):
        np.multiply.at(chance, token, 1 / (1 + np.exp(np.where(side, -odds, odds))))
    assert chance.sum() == pytest.approx(1, abs=1e-4)


def test_toxic_documents_and_spans(spark):
    """Made-up insults mark the toxic documents."""
    rng = random.Random(6)
    texts, labels = [], []
    for i in range(400):
        words = _text(rng, 50).split()
        if i % 4 == 0:
            for _ in range(3):
                words[rng.randrange(50)] = rng.choice(["zorgbag", "flumpwit"])
        texts.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs = _docs(spark, texts + ODD)
    marks = spark.createDataFrame(labels + [(None, 1), (1, None), (2, 0)], "doc_id BIGINT, toxic INT")
    model = toxicity.learn_toxicity(docs, marks, F.col("doc_id") % 5 > 0)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(got[i].predicted == (i % 4 == 0) for i in range(0, 400, 5))
    assert {texts[0][1][s["start"]:s["end"]].split()[0] for s in got[0].spans} <= {"zorgbag", "flumpwit"} and got[0].spans
    assert got[900].predicted == got[901].predicted == 0
    clean = toxicity.learn_toxicity(docs, marks.limit(0))
    assert toxicity.without_toxic(docs, clean).count() == len(texts) + len(ODD)


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    texts = [(i, _text(rng, rng.randint(1, 400))) for i in range(300)] + ODD
    sources = {i: ("b" if i < 100 else "a" if i < 290 else "c") for i in range(300)}
    docs = _docs(spark, texts, sources=sources)
    mix = mixing.mix_sources(docs, block_words=16)
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda t, p: t + p["n_words"] * p["copies"])
    rows = mix.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken")).collect()
    sizes = {s: next(r.source_size for r in rows if r.source == s) for s in ("a", "b", "c", None)}
    targets = {s: next(r.target for r in rows if r.source == s) for s in sizes}
    assert len(rows) == len(texts) and all(r.taken <= 3 * r.size for r in rows)
    assert targets["c"] == 3 * sizes["c"] and targets[None] == 3 * sizes[None] and abs(sum(targets.values()) - sum(sizes.values())) < 1e-6
    assert abs(sum(r.taken for r in rows if r.source == "a") - targets["a"]) <= 32
    out = mixing.mixed_texts(mix).select("source", F.size(F.split(F.trim("text"), r"\s+")).alias("n")).collect()
    assert sum(r.n for r in out) == sum(r.taken for r in rows)
    clashing = docs.withColumnsRenamed({"row": "key", "score": "turn"}).withColumn("start", F.lit("kept"))
    assert {(r.key, r.turn, r.start) for r in mixing.mix_sources(clashing).collect()} == {(7, "x", "kept")}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 16, 1_000_002, 1_000_003, 1_000_004, 20_000_000_000, 400_000_000_000])
def test_blocks_are_permuted_without_overflow(spark, n):
    """Places near both ends; a fixed step without a common divisor of n never repeats one."""
    blocks = spark.range(min(n, 5000)).select(F.explode(F.array("id", F.lit(n - 1) - F.col("id"))).alias("x")).distinct()
    rows = blocks.withColumn("at", mixing._shuffled(F.col("x"), F.lit(n).cast("long"))).orderBy("x").collect()
    assert len({r["at"] for r in rows}) == len(rows) and all(0 <= r["at"] < n for r in rows)
    if n > 1:
        step = (rows[1]["at"] - rows[0]["at"]) % n
        assert math.gcd(step, n) == 1 and (n < 5 or 1 < step < n - 1)


@pytest.mark.parametrize("shard_blocks", [4096, 40])
def test_mixed_texts_and_shards_hold_unbroken_words(spark, monkeypatch, shard_blocks):
    """Every word is its document and number, so gaps show."""
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", shard_blocks)
    texts = [(i, " ".join(f"{i}:{k}" for k in range(20 + 37 * i % 300))) for i in range(60)] + [(900, None), (901, "")]
    mix = mixing.mix_sources(_docs(spark, texts, sources={i: "abc"[i % 3] for i in range(60)}), block_words=16)
    wanted = mix.select("doc_id", F.explode("pieces").alias("p")).select("doc_id", "p.*").collect()
    words = sorted(f"{r.doc_id}:{k}" for r in wanted for k in range(r.first_word, r.first_word + r.n_words) for _ in range(r.copies))
    follows = lambda ws: all(int(b.split(":")[1]) == int(a.split(":")[1]) + 1 for a, b in zip(ws, ws[1:]))

    runs = [r.text.split() for r in mixing.mixed_texts(mix).collect()]
    assert sorted(w for run in runs for w in run) == words and all(map(follows, runs))

    blocks = mixing.mixed_shards(mix).collect()
    assert sorted(w for b in blocks for w in b.text.split()) == words
    slots = {}
    for b in blocks:
        slots.setdefault(b.shard, []).append(b.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and (len(slots) > 5) == (shard_blocks == 40)
    assert all(len(b.text.split()) <= 16 and all(follows(line.split()) for line in b.text.split("\n")) for b in blocks)
    assert all("abc"[int(w.split(":")[0]) % 3] == b.source for b in blocks for w in b.text.split())


def test_shards_are_even_and_keep_groups(spark):
    texts = [(i, f"text {i % 40}") for i in range(200)] + [(i, f"single {i}") for i in range(200, 500)] + ODD
    rows = sharding.balanced_shards(_docs(spark, texts), 7).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == len(texts) and sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    homes = {}
    for r in rows:
        if r.doc_id is not None and r.doc_id < 200:
            homes.setdefault(r.doc_id % 40, set()).add(r.shard)
    assert sum(len(s) > 1 for s in homes.values()) <= 6
    assert sharding.balanced_shards(_docs(spark, []), 7).count() == 0


def test_shards_follow_links_between_different_texts(spark):
    """Chains of edges: each document is linked with the next one of its chain, and no two texts are equal."""
    texts = [(i, f"text number {i}") for i in range(600)]
    edges = F.when(F.col("doc_id") < 240, F.array(F.floor(F.col("doc_id") / 2), 1000 + F.floor((F.col("doc_id") + 1) / 2)))
    edges = F.when(F.col("doc_id") % 6 == 0, F.slice(edges, 1, 1)).when(F.col("doc_id") % 6 == 5, F.slice(edges, 1, 1)).otherwise(edges)
    shard = {r.doc_id: r.shard for r in sharding.balanced_shards(_docs(spark, texts), 6, edges).collect()}
    assert sorted(list(shard.values()).count(s) for s in range(6)) == [100] * 6
    cut = sum(shard[i] != shard[i + 1] for i in range(240) if i % 6 < 5 and i < 239)
    assert cut < 50  # of 200 edges; shards drawn at random cut about 167


def test_shards_cut_no_group_that_single_rows_can_spare(spark):
    texts = [(i, f"group {i % 60}" if i < 300 else f"text number {i}") for i in range(700)]
    homes = {}
    for r in sharding.balanced_shards(_docs(spark, texts), 7).where("doc_id < 300").collect():
        homes.setdefault(r.doc_id % 60, set()).add(r.shard)
    assert all(len(h) == 1 for h in homes.values())


def test_common_keys_are_looked_up_whole(spark):
    rows = spark.range(5000).select(F.when(F.col("id") < 3000, 0).otherwise(F.col("id")).alias("key"), "id")
    table = rows.groupBy("key").agg(F.count(F.lit(1)).alias("holders"))
    found = sharding._look_up(rows, table, "key", 5000)
    assert found.count() == found.select("id").distinct().count() == 5000


def test_texts_are_scored_without_training_texts(spark):
    docs = _docs(spark, ODD + [(1, "two words")])
    got = {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in language_model.score_texts(docs, docs.limit(0)).collect()}
    assert {(1, 3, 0, 0, 0.0, 0.0), (900, 1, 0, 0, 0.0, 0.0), (902, 1, 0, 0, 0.0, 0.0)} <= got
    assert language_model.score_texts(docs.limit(0), docs).count() == 0


def test_texts_with_any_sentence_in_common_are_linked(spark):
    # Sentences made up for the test; each other text repeats one of the first text's, in other words around it.
    sentences = [f"sentence number {i} of the text" for i in range(12)]
    texts = [". ".join(sentences) + "."] + [f"Before {i}. {s.capitalize()}! After {i}?" for i, s in enumerate(sentences)]
    keys = [set(r.keys) for r in _docs(spark, enumerate(texts)).select("doc_id", sharding.shared_sentences().alias("keys")).orderBy("doc_id").collect()]
    assert [len(keys[0] & other) for other in keys[1:]] == [1] * len(sentences)
    assert not keys[1] & keys[2]
