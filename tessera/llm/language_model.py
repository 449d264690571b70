"""Score texts with a hashed maximum-entropy language model.

The next token's probability has two factors: that of its class and that of the token within
its class.  Both depend on the words before it.

*Classes.*  Words are dealt to ``SUFFIXES`` buckets by their last two bytes, and buckets that
keep the same company (words before and after) are merged into ``CLASSES`` classes.  The end of a
text is a class of its own.

*Decisions.*  A binary tree leads to the classes and on to the words of each class, by short ways to
frequent ones.  Each fork is a two-way softmax, so the model sums to one without a pass over the vocabulary.
The ``FREQUENT`` most frequent words have leaves of their own; the others of a class share ``GROUPS`` leaves,
in which relative frequencies (with 0.1 added to each count and one unknown word) tell them apart.

*Features.*  A fork starts from the words counted on its sides and adds a weight for each n-gram and skip
feature of the three words before.  The table of hashed weights grows with the training texts.  A feature's
weights for neighbouring forks lie side by side, as the way to a word uses them together.

*Training.*  Every training text enters one of ``UPDATES`` updates.  As many tasks as run at
once sum the gradients of their texts, and the sums are added up by stretches of the table.

Scoring walks over hashed words in NumPy batches.  The counts of the most frequent words are
known to every task; those of the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tokens import NON_SPACE, Words, lists, mix, per_block, signed, text_blocks, words_of
from tessera.session import scratch_path, table_path, write_state

SUFFIXES = 256
CLASSES = 24
END, START = CLASSES, CLASSES + 1
FREQUENT = 1 << 17
GROUPS = 64
ADDED = 0.1
UPDATES = 6
#: Features overlap, so an update moves each weight by a part of its own best step, at most by LONGEST; rare features move less.
OVERLAP, RIDGE, LONGEST = 4.0, 2.0, 1.0
#: The table has about one weight for so many training tokens, within these powers of two.
TOKENS_A_WEIGHT, LEAST_BITS, MOST_BITS = 12, 18, 23
STRETCH = 1 << 12
#: Forks on so many levels of the tree have their weights for a feature side by side.
LEVELS = 4
#: Tokens whose decisions are held in memory at once.
TOKENS_AT_ONCE = 1 << 12
_END_WORD = np.uint64(0x5E4D)


def _suffixes(words: Words) -> np.ndarray:
    """Each word's bucket, from its last two bytes."""
    last = words.data[words.ends - 1].astype(np.int64)
    before = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0).astype(np.int64)
    return (last * 167 + before * 59 + (before >> 3)) % SUFFIXES


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts with their bucket; pairs of neighbouring buckets come with bucket -1."""
    pairs = np.zeros(SUFFIXES**2, np.int64)
    row = lambda word, bucket, n: pa.record_batch({"word": pa.array(word), "bucket": pa.array(bucket, pa.int32()), "n": pa.array(n)})
    for batch in batches:
        for block in text_blocks(batch):
            words = words_of(block.column("text"), NON_SPACE)
            found, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
            suffixes = _suffixes(words)
            yield row(signed(found), suffixes[first], n)
            yield row(signed(np.array([_END_WORD])), [SUFFIXES], [block.num_rows])
            same = np.diff(words.owners()) == 0
            pairs += np.bincount((suffixes[:-1] * SUFFIXES + suffixes[1:])[same], minlength=SUFFIXES**2)
    seen = np.flatnonzero(pairs)
    yield row(seen, np.full(len(seen), -1), pairs[seen])


def _merge_suffixes(pairs: np.ndarray) -> np.ndarray:
    """The class of each bucket: k-means on the square roots of the shares of its neighbours."""
    mass = pairs.sum(axis=1) + pairs.sum(axis=0)
    profile = np.hstack([pairs / np.maximum(1, pairs.sum(axis=1, keepdims=True)), pairs.T / np.maximum(1, pairs.sum(axis=0))[:, None]])
    profile = np.sqrt(profile)
    centres = [profile[np.argmax(mass)]]
    while len(centres) < CLASSES:
        away = np.min([((profile - c) ** 2).sum(axis=1) for c in centres], axis=0)
        centres.append(profile[np.argmax(away * mass)])
    for _ in range(30):
        label = np.argmin([((profile - c) ** 2).sum(axis=1) for c in centres], axis=0)
        centres = [np.average(profile[label == k], axis=0, weights=mass[label == k] + 1e-9) if (label == k).any() else centres[k] for k in range(CLASSES)]
    return label


@dataclass
class Tree:
    """Ways to the leaves: those of leaf i are ``steps[offsets[i]:offsets[i + 1]]``, each twice the fork plus the side taken."""

    offsets: np.ndarray
    steps: np.ndarray
    start: np.ndarray  # log odds of side 1 at each fork by counts alone
    places: np.ndarray  # of each fork's weight; a feature's hash shifts them all


def _fork_places(parents: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """A place for each fork: hashed for the first of LEVELS levels, and next to it for those below.

    ``parents`` are greater than their children; the last fork is the root.
    """
    above, side = parents.tolist(), sides.tolist()
    level, first, within = [0] * len(above), list(range(len(above))), [1] * len(above)
    for fork in range(len(above) - 2, -1, -1):
        parent = above[fork]
        level[fork] = (level[parent] + 1) % LEVELS
        if level[fork]:
            first[fork], within[fork] = first[parent], 2 * within[parent] + side[fork]
    return (mix(np.array(first, np.uint64) + np.uint64(1)) >> np.uint64(32) << np.uint64(LEVELS)).astype(np.int64) | np.array(within)


def _grow_tree(counts: np.ndarray, classes: np.ndarray) -> Tree:
    """Huffman trees over the leaves of each class, joined by one over the classes."""
    n = len(counts)
    mass, parent, side = counts.tolist(), [0] * n, [0] * n

    def join(nodes: list[int]) -> int:
        heap = [(mass[i], i) for i in nodes]
        heapify(heap)
        while len(heap) > 1:
            new = len(mass)
            pair = heappop(heap), heappop(heap)
            for which, (_, node) in enumerate(pair):
                parent[node], side[node] = new, which
            mass.append(pair[0][0] + pair[1][0])
            parent.append(new)
            side.append(0)
            heappush(heap, (mass[new], new))
        return heap[0][1]

    order = np.argsort(classes, kind="stable")
    root = join([join(part.tolist()) for part in np.split(order, np.flatnonzero(np.diff(classes[order])) + 1)])
    parents, sides, masses = np.array(parent), np.array(side), np.array(mass, float)
    leaves, at, found = np.arange(n), np.arange(n), []
    while len(leaves):
        found.append((leaves, (parents[at] - n) * 2 + sides[at]))
        on = parents[at] != root
        leaves, at = leaves[on], parents[at][on]
    owners, steps = (np.concatenate(x) for x in zip(*found))
    weight = np.zeros((2, len(mass) - n))
    below = np.flatnonzero(np.arange(len(mass)) != root)
    weight[sides[below], parents[below] - n] = masses[below]
    return Tree(np.searchsorted(np.sort(owners), np.arange(n + 1)), steps[np.argsort(owners, kind="stable")].astype(np.int32),
                np.log((weight[1] + ADDED) / (weight[0] + ADDED)).astype(np.float32), _fork_places(parents[n:] - n, sides[n:]))


@dataclass
class Vocabulary:
    """Classes of suffix buckets, and the frequent words in hash order with their counts.

    Leaves are numbered: frequent words first, then GROUPS for each class, then the end of a text.
    """

    classes: np.ndarray
    known: np.ndarray
    counts: np.ndarray
    tree: Tree

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place among the frequent ones, and whether it is one."""
        at = np.minimum(np.searchsorted(self.known, hashes), max(0, len(self.known) - 1))
        return at, self.known[at] == hashes if len(self.known) else np.zeros(len(at), bool)


def _shared_leaf(classes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return classes * GROUPS + (hashes % np.uint64(GROUPS)).astype(np.int64)


def _contexts(words: Words, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token, ends included: its hashed features (one row a feature), its leaf, and its text."""
    n = len(words.offsets) - 1
    starts = words.offsets + 4 * np.arange(n + 1)  # three starts before and one end behind each text
    owner = words.owners()
    places = np.arange(len(owner)) + 4 * owner + 3
    own = vocabulary.classes[_suffixes(words)]
    at, is_known = vocabulary.find(words.hashes)
    line, classes, leaves = np.zeros(starts[-1], np.uint64), np.full(starts[-1], START, np.uint64), np.full(starts[-1], -1)
    line[places], classes[places] = words.hashes, own
    leaves[places] = np.where(is_known, at, len(vocabulary.known) + _shared_leaf(own, words.hashes))
    leaves[starts[1:] - 1] = len(vocabulary.known) + CLASSES * GROUPS
    at = np.flatnonzero(leaves >= 0)
    first, second, third = (line[at - k] * np.uint64(f) for k, f in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (3, 0x165667B19E3779F9)))
    of_classes = classes[at - 1] * np.uint64(32) + classes[at - 2]
    groups = [first, second, first + second, first + third, first + second + third, of_classes, of_classes * np.uint64(32) + classes[at - 3]]
    features = np.stack([mix(g + np.uint64(kind << 40 | 1)).astype(np.uint32) for kind, g in enumerate(groups)])
    return features, leaves[at], np.repeat(np.arange(n), np.diff(words.offsets) + 1)


def _decisions(features: np.ndarray, leaves: np.ndarray, tree: Tree, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """The forks on the ways to the leaves: token, side taken, log odds of side 1, and the places of the weights in use."""
    features = (features >> np.uint32(33 - len(weights).bit_length())).astype(np.intp)
    places = tree.places & (len(weights) - 1)
    for low in range(0, len(leaves), TOKENS_AT_ONCE):
        part = leaves[low:low + TOKENS_AT_ONCE]
        length = tree.offsets[part + 1] - tree.offsets[part]
        token = np.repeat(np.arange(len(part)), length)
        steps = tree.steps[np.arange(len(token)) + (tree.offsets[part] - np.cumsum(length) + length)[token]]
        forks = steps >> 1
        odds, of_forks = tree.start[forks], places[forks]
        used = []
        for row in features[:, low:low + TOKENS_AT_ONCE]:
            used.append(np.repeat(row, length) ^ of_forks)
            odds += weights[used[-1]]
        yield token + low, steps & 1, odds, used


def _train(texts: DataFrame, vocabulary: Vocabulary, n_tokens: int) -> np.ndarray:
    """The weights of all hashed features."""
    context = texts.sparkSession.sparkContext
    bits = int(np.clip(np.round(np.log2(max(1, n_tokens) / TOKENS_A_WEIGHT)), LEAST_BITS, MOST_BITS))
    weights = np.zeros(1 << bits, np.float32)
    fixed = context.broadcast(vocabulary)
    for update in range(UPDATES):
        shared = context.broadcast(weights)

        def slopes(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            """Gradient (real part) and curvature (imaginary part) by stretches of the table, each number's upper half."""
            weights = shared.value.copy()  # arrays made here lie in large memory pages, which are faster to read at random
            total = np.zeros(len(weights), np.complex64)
            for batch in batches:
                for block in text_blocks(batch):
                    features, leaves, _ = _contexts(words_of(block.column("text"), NON_SPACE), fixed.value)
                    for _, side, odds, used in _decisions(features, leaves, fixed.value.tree, weights):
                        chance = 1 / (1 + np.exp(-odds))
                        slope = np.empty(len(odds), np.complex64)
                        slope.real, slope.imag = side - chance, chance * (1 - chance)
                        for places in used:
                            np.add.at(total, places, slope)
            rows = total.reshape(-1, STRETCH)
            for i in np.flatnonzero(rows.any(axis=1)):
                yield pa.record_batch({"stretch": pa.array([i], pa.int32()), "slope": pa.array([rows[i].view(np.uint16)[1::2].tobytes()], pa.binary())})

        def move(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for i, slope in zip(batch.column("stretch").to_pylist(), batch.column("slope")):
                    sums[i] = sums.get(i, 0) + (np.frombuffer(slope.as_buffer(), np.uint16).astype(np.uint32) << 16).view(np.complex64)
            for i, slope in sums.items():
                old = shared.value[i * STRETCH:(i + 1) * STRETCH]
                new = old + np.clip(slope.real / (OVERLAP * slope.imag + RIDGE), -LONGEST, LONGEST)
                yield pa.record_batch({"stretch": pa.array([i], pa.int32()), "weights": pa.array([new.astype(np.float32).tobytes()], pa.binary())})

        # Each task passes on a sum over the whole table, so there are only as many tasks as can run at once.
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(UPDATES)) == update).coalesce(max(2, context.defaultParallelism))
        moved = part.mapInArrow(slopes, "stretch int, slope binary").repartition("stretch").mapInArrow(move, "stretch int, weights binary")
        weights = weights.copy()
        for row in moved.toLocalIterator():
            weights[row["stretch"] * STRETCH:(row["stretch"] + 1) * STRETCH] = np.frombuffer(row["weights"], np.float32)
        shared.unpersist()
    return weights


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score for each row of ``docs``.

    Both inputs need ``doc_id`` and ``text``; the model learns from all texts of ``training``.  Scores are
    log10 probabilities: ``base_score`` of a unigram model with ADDED on each count, ``score`` of the model
    above.  Null and empty texts consist of their end alone.  Repeated rows score alike.  Without training
    texts no token is likelier than another: nothing is known and all scores are 0.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "language_model")
    texts = training.select("text")
    counted = texts.mapInArrow(_count_words, "word long, bucket int, n long").groupBy("word", "bucket").agg(F.sum("n").alias("n"))
    write_state(counted, f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    if counts.isEmpty():
        none, tokens = F.lit(0).cast("long"), F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) + 1
        return docs.select("doc_id", tokens.cast("long").alias("n_tokens"), none.alias("n_known"), none.alias("train_tokens"),
                           F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score"))
    pairs = np.zeros(SUFFIXES**2)
    seen = counts.where("bucket = -1").toPandas()
    pairs[seen["word"].to_numpy(np.int64)] = seen["n"]
    classes = _merge_suffixes(pairs.reshape(SUFFIXES, SUFFIXES))

    counts = counts.where("bucket >= 0")
    sizes = (counts.groupBy("bucket", F.pmod("word", F.lit(GROUPS)).alias("group"))
             .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas())
    n_train, n_words = int(sizes["n"].sum()), int(sizes["words"].sum())
    end_n = int(sizes.loc[sizes["bucket"] == SUFFIXES, "n"].sum())
    frequent = counts.where(F.col("bucket") < SUFFIXES).orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    known = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    known, known_n, known_class = known[order], frequent["n"].to_numpy(np.int64)[order], classes[frequent["bucket"].to_numpy(int)[order]]

    words_in = sizes[sizes["bucket"] < SUFFIXES]
    shared_leaf = _shared_leaf(classes[words_in["bucket"].to_numpy(int)], words_in["group"].to_numpy(np.uint64))
    of_known = _shared_leaf(known_class, known)
    in_leaf = np.bincount(shared_leaf, words_in["n"], CLASSES * GROUPS) - np.bincount(of_known, known_n, CLASSES * GROUPS)
    others = np.bincount(shared_leaf, words_in["words"], CLASSES * GROUPS) - np.bincount(of_known, minlength=CLASSES * GROUPS)
    in_leaf += ADDED * (others + 1)
    tree = _grow_tree(np.concatenate([known_n, in_leaf, [end_n + ADDED]]),
                      np.concatenate([known_class, np.repeat(np.arange(CLASSES), GROUPS), [END]]))
    vocabulary = Vocabulary(classes, known, known_n, tree)
    shared = spark.sparkContext.broadcast((vocabulary, _train(texts, vocabulary, n_train), np.log10(in_leaf)))

    def score(weights: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Each text's score up to the leaves, its frequent words' part of the base score, and its other words."""
        vocabulary, _, in_leaf = shared.value
        words = words_of(batch.column("text"), NON_SPACE)
        n, owner = batch.num_rows, words.owners()
        features, leaves, text = _contexts(words, vocabulary)
        by_leaf = np.zeros(n)
        for token, side, odds, _ in _decisions(features, leaves, vocabulary.tree, weights):
            by_leaf -= np.bincount(text[token], np.log1p(np.exp(np.where(side, -odds, odds))), n) / np.log(10)
        at, is_known = vocabulary.find(words.hashes)
        count_part = np.bincount(owner[is_known], np.log10(vocabulary.counts[at[is_known]] + ADDED), n)
        rest = np.flatnonzero(~is_known)
        by_leaf -= np.bincount(owner[rest], in_leaf[_shared_leaf(vocabulary.classes[_suffixes(words)[rest]], words.hashes[rest])], n)
        return pa.record_batch({"doc_id": batch.column("doc_id"), "n_tokens": pa.array(np.diff(words.offsets) + 1), "by_leaf": pa.array(by_leaf),
                                "counted": pa.array(count_part), "n_counted": pa.array(np.bincount(owner[is_known], minlength=n)),
                                "rest": lists(signed(words.hashes[rest]), np.searchsorted(rest, words.offsets))})

    def score_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return per_block(partial(score, shared.value[1].copy()))(batches)

    scored = docs.select("doc_id", "text").mapInArrow(
        score_all, "doc_id long, n_tokens long, by_leaf double, counted double, n_counted long, rest array<long>")
    write_state(scored.withColumn("row", F.monotonically_increasing_id()), f"{path}/scored")
    scored = spark.read.parquet(f"{path}/scored")
    rest = (scored.select("row", F.explode("rest").alias("word")).join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + ADDED) - np.log10(ADDED)).alias("more"), F.count(F.lit(1)).alias("n_more")))
    of_rest = F.size("rest") * float(np.log10(ADDED)) + F.coalesce("more", F.lit(0.0))
    base = F.col("counted") + of_rest + float(np.log10(end_n + ADDED)) - F.col("n_tokens") * float(np.log10(n_train + ADDED * (n_words + 1)))
    n_known = F.col("n_counted") + F.coalesce("n_more", F.lit(0)) + int(end_n > 0)
    return (scored.join(rest, "row", "left")
            .select("doc_id", "n_tokens", n_known.cast("long").alias("n_known"), F.lit(n_train).cast("long").alias("train_tokens"),
                    base.alias("base_score"), (F.col("by_leaf") + of_rest).alias("score")))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents; a tenth of the documents is held out of learning."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)
