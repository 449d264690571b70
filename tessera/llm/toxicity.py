"""Toxic spans with a linear-chain conditional random field.

Only documents carry labels, so tokens are labelled first: in a toxic document the
words that toxic documents favour most strongly are marked, the others are not.  The
field has two states; a token's features are the word and its beginnings, a
transition weight keeps spans together.  Forward-backward gives each token's marginal
probability.  A document's score is a logistic function of its highest marginal, its
expected number of toxic tokens and its length; runs of tokens at 0.5 or more are
reported as offending spans.

Learning uses a sample of at most ``MAX_DOCUMENTS`` labelled documents and
about ``MAX_SEQUENCES`` sequences from them, never twice as many; scoring covers whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tokens import LETTERS, Words, per_block, signed, words_of
from tessera.session import scratch_path, table_path, write_state

MAX_DOCUMENTS = 20_000
MAX_SEQUENCES = 12_000
#: Words and beginnings with a weight of their own: those whose document counts differ most between the labels.
VOCABULARY = 4_000
#: Lengths in bytes of the beginnings that serve as features beside the whole word.
PREFIXES = (3, 4, 5, 6, 7, 8)
SEQUENCE = 32
STEPS = 60
_FILTER = np.uint64((1 << 18) - 1)


@dataclass
class ToxicityModel:
    """Weights of state 1 against state 0.  Feature 0 is anything else, 1 is padding."""

    vocabulary: np.ndarray  # sorted hashes; entry i is feature i + 2
    weights: np.ndarray
    transitions: np.ndarray  # [from, to]
    bias: float = -2.0
    document: np.ndarray | None = None  # logistic weights of ``_summary``

    def __post_init__(self) -> None:
        self.known = np.zeros(int(_FILTER) + 1, bool)
        self.known[(self.vocabulary & _FILTER).astype(np.int64)] = True

    def features(self, words: Words) -> np.ndarray:
        """One column per feature of each token: the word, then its beginnings."""
        found = np.zeros((len(words.hashes), 1 + len(PREFIXES)), np.int32)
        for column, hashes in enumerate(_hashes(words)):
            maybe = np.flatnonzero(self.known[(hashes & _FILTER).astype(np.int64)])
            if len(maybe):
                at = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
                found[maybe, column] = np.where(self.vocabulary[at] == hashes[maybe], at + 2, 0)
        return found

    def marginals(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _marginals(self.weights[table].sum(axis=2) + self.bias, self.transitions)


def _hashes(words: Words) -> list[np.ndarray]:
    return [words.hashes, *(words.prefixes(size) for size in PREFIXES)]


def _sequences(words: Words, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of SEQUENCE tokens that never cross documents, and each token's flat position in them."""
    rows = -(-np.diff(words.offsets) // SEQUENCE)
    first, owner = np.concatenate([[0], np.cumsum(rows)]), words.owners()
    flat = first[owner] * SEQUENCE + np.arange(len(features)) - words.offsets[owner]
    table = np.ones((first[-1] * SEQUENCE, features.shape[1]), np.int32)
    table[flat] = features
    return table.reshape(-1, SEQUENCE, features.shape[1]), flat


def _marginals(emissions: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(state 1) of each token, and the expected number of each transition, by forward-backward."""
    n, length = emissions.shape
    step = np.exp(transitions)
    chance = 1 / (1 + np.exp(-emissions.T))
    local = np.stack([1 - chance, chance])
    ahead, back = np.empty((2, length, n)), np.ones((2, length, n))
    for t in range(length):
        reach = local[:, t].copy()
        if t:
            reach *= np.stack([ahead[0, t - 1] * step[0, j] + ahead[1, t - 1] * step[1, j] for j in (0, 1)])
        ahead[:, t] = reach / reach.sum(axis=0)
    for t in range(length - 2, -1, -1):
        coming = local[:, t + 1] * back[:, t + 1]
        reach = np.stack([step[i, 0] * coming[0] + step[i, 1] * coming[1] for i in (0, 1)])
        back[:, t] = reach / reach.sum(axis=0)
    both = ahead * back
    pairs = [ahead[i, :-1] * step[i, j] * local[j, 1:] * back[j, 1:] for i in (0, 1) for j in (0, 1)]
    total = sum(pairs)
    return (both[1] / both.sum(axis=0)).T, np.array([(p / total).sum() for p in pairs]).reshape(2, 2)


def _train(model: ToxicityModel, table: np.ndarray, labels: np.ndarray) -> None:
    """Maximise the conditional likelihood by gradient steps with a rate for each weight."""
    states = labels.astype(bool)
    seen = np.array([[np.sum((states[:, :-1] == i) & (states[:, 1:] == j)) for j in (False, True)] for i in (False, True)])
    size = len(model.weights)
    scale, scale_t, scale_b = np.full(size, 1e-6), np.full((2, 2), 1e-6), 1e-6
    for _ in range(STEPS):
        found, moves = model.marginals(table)
        missing = labels - found
        slope = np.bincount(table.reshape(-1), np.repeat(missing.reshape(-1), table.shape[2]), size) - 0.1 * model.weights
        slope[:2] = 0
        slope_t, slope_b = seen - moves - 0.1 * model.transitions, missing[table[:, :, 0] != 1].sum()
        scale, scale_t, scale_b = scale + slope**2, scale_t + slope_t**2, scale_b + slope_b**2
        model.weights += 0.5 * slope / np.sqrt(scale + 1e-9)
        model.transitions += 0.2 * slope_t / np.sqrt(scale_t)
        model.bias += 0.5 * slope_b / np.sqrt(scale_b)


def _summary(words: Words, chances: np.ndarray) -> np.ndarray:
    """Per document: 1, the highest marginal, the logarithms of the expected toxic tokens and of the length."""
    n = len(words.offsets) - 1
    most, owner = np.zeros(n), words.owners()
    np.maximum.at(most, owner, chances)
    return np.stack([np.ones(n), most, np.log1p(np.bincount(owner, np.where(chances > 0.1, chances, 0), n)), 0.1 * np.log1p(np.diff(words.offsets))], axis=1)


def _fit_documents(rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton's steps."""
    weights = np.zeros(rows.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (toxic - chance) - 0.01 * weights
        weights += np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + 0.01 * np.eye(len(weights)), slope)
    return weights


def _tag(model: ToxicityModel, words: Words) -> np.ndarray:
    """Each token's marginal."""
    if not len(words.hashes):
        return np.zeros(0)
    table, flat = _sequences(words, model.features(words))
    return model.marginals(table)[0].reshape(-1)[flat]


def _judge(model: ToxicityModel, words: Words, chances: np.ndarray) -> np.ndarray:
    """Each document's score."""
    return 1 / (1 + np.exp(-np.clip(_summary(words, chances) @ model.document, -30, 30)))


def learn_toxicity(docs: DataFrame, labels: DataFrame, allowed: Column | None = None) -> ToxicityModel:
    """Fit the model on documents with a label; ``allowed`` may hold label rows back by doc_id.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``toxic`` (0, 1 or null);
    of several labels the highest counts.  Without a toxic document, nothing is toxic.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "toxicity")
    known = (labels.where("doc_id is not null and toxic is not null").where(F.lit(True) if allowed is None else allowed)
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    chance = min(1.0, 0.95 * MAX_DOCUMENTS / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(chance * (1 << 30)))
    # MAX_DOCUMENTS bounds the sample, so every task can hold its ids.
    write_state(docs.select("doc_id", "text").join(F.broadcast(chosen.limit(MAX_DOCUMENTS)), "doc_id"), f"{path}/sample")
    sample = spark.read.parquet(f"{path}/sample")

    def spread(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Each document's distinct words and beginnings."""
        words = words_of(batch.column("text"), LETTERS)
        hashes = np.concatenate(_hashes(words))
        owners = np.tile(words.owners(), 1 + len(PREFIXES))
        order = np.lexsort([hashes, owners])
        hashes, owners = hashes[order], owners[order]
        new = hashes != 0
        new[1:] &= (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
        counted, at = np.unique(hashes[new], return_inverse=True)
        toxic = batch.column("toxic").to_numpy()[owners[new]]
        return pa.record_batch({"feature": pa.array(signed(counted)), "n": pa.array(np.bincount(at, minlength=len(counted))),
                                "toxic": pa.array(np.bincount(at, toxic, len(counted)).astype(np.int64))})

    sizes = sample.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"), F.sum(F.length("text")).alias("characters")).first()
    expected = F.col("n") * (sizes["toxic"] or 0) / max(1, sizes["n"])
    surprise = (F.col("toxic") - expected) / F.sqrt(expected + 0.5)
    best = (sample.mapInArrow(per_block(spread), "feature long, n long, toxic long").groupBy("feature")
            .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).where("n >= 3")
            .select("feature", surprise.alias("surprise")).orderBy(F.desc(F.abs("surprise")), "feature").limit(VOCABULARY).toPandas())
    hashes = best["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    surprises = np.concatenate([[0, 0], best["surprise"].to_numpy(float)[order]])
    model = ToxicityModel(hashes[order], np.zeros(len(hashes) + 2), np.zeros((2, 2)))

    # A token takes about six characters; sequences with a marked token are ten times as likely to be taken.
    taken = min(1.0, MAX_SEQUENCES * SEQUENCE * 6 / max(1, sizes["characters"] or 0))

    def label(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Mark the words that come near the most surprising one of their toxic document."""
        words = words_of(batch.column("text"), LETTERS)
        features, owner = model.features(words), words.owners()
        strength = surprises[features].max(axis=1, initial=0)
        most = np.full(batch.num_rows, 6.0)
        np.maximum.at(most, owner, strength)
        marked = (strength >= 0.5 * most[owner]) & (batch.column("toxic").to_numpy()[owner] == 1)
        table, flat = _sequences(words, features)
        states = np.zeros(len(table) * SEQUENCE, np.int8)
        states[flat] = marked
        states = states.reshape(-1, SEQUENCE)
        draw = (words.hashes[flat % SEQUENCE == 0] >> np.uint64(11)) / 2.0**53
        keep = np.flatnonzero(draw < taken * np.where(states.any(axis=1), 10, 1))
        return pa.record_batch({"features": pa.array([x.tobytes() for x in table[keep]], pa.binary()),
                                "states": pa.array([x.tobytes() for x in states[keep]], pa.binary())})

    rows = (sample.mapInArrow(per_block(label), "features binary, states binary")
            .orderBy(F.xxhash64("features", "states")).limit(2 * MAX_SEQUENCES).toPandas())
    if len(rows):
        table = np.frombuffer(b"".join(map(bytes, rows["features"])), np.int32).reshape(-1, SEQUENCE, 1 + len(PREFIXES))
        _train(model, table, np.frombuffer(b"".join(map(bytes, rows["states"])), np.int8).reshape(-1, SEQUENCE))

    def summarise(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = words_of(batch.column("text"), LETTERS)
        found = _summary(words, _tag(model, words))
        return pa.record_batch({"toxic": batch.column("toxic")} | {f"x{i}": pa.array(found[:, i]) for i in range(4)})

    found = sample.mapInArrow(per_block(summarise), "toxic int, x0 double, x1 double, x2 double, x3 double").toPandas().to_numpy(float)
    model.document = _fit_documents(found[:, 1:], found[:, 0]) if found[:, 0].any() else np.array([-9.0, 0, 0, 0])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score, predicted and spans (start and end in code points) for each row.

    Null, empty and wordless texts get the score of a text without toxic tokens.  Repeated
    rows score alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = words_of(batch.column("text"), LETTERS)
        chances, owner = _tag(shared.value, words), words.owners()
        scores = _judge(shared.value, words, chances)
        bad = np.flatnonzero(chances >= 0.5)
        opens = np.ones(len(bad), bool)
        opens[1:] = (np.diff(bad) > 1) | (np.diff(owner[bad]) > 0)
        closes = np.roll(opens, -1)
        points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        of, text_start = owner[bad[opens]], points[words.texts]
        spans = pa.StructArray.from_arrays([pa.array(points[words.starts[bad[opens]]] - text_start[of]),
                                            pa.array(points[words.ends[bad[closes]]] - text_start[of])], ["start", "end"])
        offsets = pa.array(np.searchsorted(of, np.arange(batch.num_rows + 1)).astype(np.int32))
        return pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(scores), "predicted": pa.array((scores >= 0.5).astype(np.int32)),
                                "spans": pa.ListArray.from_arrays(offsets, spans)})

    return docs.select("doc_id", "text").mapInArrow(
        per_block(score), "doc_id long, score double, predicted int, spans array<struct<start: long, end: long>>")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = words_of(batch.column("text"), LETTERS)
        return batch.filter(pa.array(_judge(shared.value, words, _tag(shared.value, words)) < 0.5))

    return docs.mapInArrow(per_block(keep), docs.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out of learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    model = learn_toxicity(docs, spark.read.parquet(table_path(tables_dir, "labels")), ~held_out)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "spans")
