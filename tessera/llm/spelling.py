"""Group spelling variants: words that one inserted, deleted or replaced letter apart.

Words of equal length whose letters fall into ``groups`` classes in equal numbers form a cell.  One edit moves
a word by at most one letter between classes, so its near words stand in the same cell or in few
neighbouring ones, of the same or an adjacent length.  Cells are cut into blocks of bounded size, and pairs of
blocks are dealt over the cluster.

For a pair of blocks, one NumPy product of their letter counts (a Gram matrix) gives the squared distances of
all their words: 2 after a replacement, 1 after an insertion.  Only such pairs are compared letter by letter.
Nothing is left out, however common a word or large a cell.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tokens import text_blocks
from tessera.session import scratch_path, table_path, write_state

#: The letters of words: basic Latin and the Latin-1 range from U+00C0.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
LEAST_LENGTH, LEAST_COUNT = 7, 2
#: A form is at least so many times as frequent as its variant.
DOMINANCE = 10
#: Runs of so many letters are checked one at a time.
LONG_RUN = 64
#: Distinct words that a task counts before it passes them on.
WORDS_AT_ONCE = 500_000
BLOCK_WORDS = 2048
BLOCK_LETTERS = 1 << 20
#: Words whose pairs make one task's work.
TASK_WORDS = 8192
#: Squared distances taken at once, few enough to stay in a core's cache.
PAIRS_AT_ONCE = 1 << 18
#: Candidate pairs that are compared letter by letter at once, counted in letters.
LETTERS_AT_ONCE = 1 << 22

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_LETTER = np.isin(np.arange(256), list(LETTERS.encode("latin-1")))
#: What each last byte contributes to a CRC-32.
_CRC = np.array([zlib.crc32(bytes([i])) ^ zlib.crc32(b"\0") for i in range(256)], np.uint32)
_COLUMN = np.zeros(256, int)
_COLUMN[list(LETTERS.encode("latin-1"))] = np.arange(len(LETTERS))


def _checksums(runs: np.ndarray, starts: np.ndarray, lengths: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The CRC-32 of each run of Latin-1 letters as UTF-8, going on from the checksums ``before``."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths, found = starts[order], lengths[order], before[order]
    many = np.searchsorted(-lengths, -LONG_RUN)
    for i in range(many):
        found[i] = zlib.crc32(runs[starts[i]:starts[i] + lengths[i]].tobytes().decode("latin-1").encode(), int(found[i]))
    rest = ~found[many:]
    for at in range(lengths[many] if many < len(lengths) else 0):
        on = np.searchsorted(-lengths[many:], -at)
        letter = runs[starts[many:many + on] + at].astype(np.uint32)
        accented = letter >= 0x80
        state = rest[:on]
        state = np.where(accented, _CRC[(state ^ 0xC3) & 0xFF] ^ (state >> 8), state)
        letter = np.where(accented, letter - 0x40, letter)
        rest[:on] = _CRC[(state ^ letter) & 0xFF] ^ (state >> 8)
    found[many:] = ~rest
    back = np.empty_like(found)
    back[order] = found
    return back


def _damaged_words(ids: list, texts: list, damage: int) -> list[str]:
    """All words of the texts with at least LEAST_LENGTH letters; some lose a letter, see ``document_words``."""
    # One byte a letter; characters beyond Latin-1 become question marks, which end words as they do.
    lines = [(text or "").encode("latin-1", "replace") for text in texts]
    data = _LOWER_CASE[np.frombuffer(b"\n" + b"\n".join(lines) + b"\n", np.uint8)]
    edges = np.flatnonzero(np.diff(_IS_LETTER[data].astype(np.int8))) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    starts, lengths = starts[lengths >= LEAST_LENGTH], lengths[lengths >= LEAST_LENGTH]
    text = np.searchsorted(np.cumsum([len(line) + 1 for line in lines]), starts - 1, "right")
    seeds = np.array([zlib.crc32(f"{'' if i is None else i}:".encode()) for i in ids], np.uint32)
    check = _checksums(data, starts, lengths, seeds[text])
    loses = check % damage == 0
    kept = ~loses | (lengths > LEAST_LENGTH)
    # Keep the letters of words and the character before each, which becomes their separator.
    change = np.zeros(len(data) + 1, np.int8)
    change[starts[kept] - 1] = 1
    change[(starts + lengths)[kept]] -= 1
    keep = np.cumsum(change[:-1], dtype=np.int8) > 0
    keep[(starts + check % lengths)[loses & kept]] = False
    data[starts - 1] = ord("\n")
    return data[keep].tobytes().decode("latin-1").split("\n")[1:]


def document_words(docs: DataFrame, damage: int = 31) -> DataFrame:
    """word and n, its occurrences in all texts, for words of at least LEAST_LENGTH letters and LEAST_COUNT occurrences.

    Where ``damage`` divides the checksum of doc_id and word, the occurrence loses a letter, which gives the
    corpus spelling mistakes at a known rate.  Only A-Z are lower-cased.  Null texts have no words; a null id counts as empty.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        rows = lambda: pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})
        for batch in batches:
            for block in text_blocks(batch):
                counts.update(_damaged_words(block.column("doc_id").to_pylist(), block.column("text").to_pylist(), damage))
                if len(counts) > WORDS_AT_ONCE:
                    yield rows()
                    counts.clear()
        yield rows()

    return (docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= LEAST_COUNT))


def _steps(groups: int) -> list[tuple[int, int]]:
    """Moves (length, cell) from a word's cell to those of its near words, one of each pair of opposite moves."""
    value = _cell_values(groups)
    return [(0, 0)] + [(1, v) for v in value] + [(0, value[i] - value[j]) for i in range(groups) for j in range(i)]


def _cell_values(groups: int) -> list[int]:
    """What a letter of each class adds to the number of its word's cell."""
    return [zlib.crc32(bytes([i])) for i in range(groups)]


def _cell(word: str, groups: int) -> Column:
    counts = (F.regexp_count(word, F.lit(f"[{LETTERS[i::groups]}]")).cast("long") * v for i, v in enumerate(_cell_values(groups)))
    return sum(counts, F.lit(0).cast("long"))


def _letter_counts(words: np.ndarray) -> np.ndarray:
    """How often each of LETTERS occurs in each row of bytes."""
    n, width = len(words), len(LETTERS)
    return np.bincount((np.arange(n)[:, None] * width + _COLUMN[words]).ravel(), minlength=n * width).reshape(n, width)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` and ``b`` are one edit apart; those of ``b`` are as long or one longer."""
    length = a.shape[1]
    if b.shape[1] == length:
        return (a != b).astype(np.float32) @ np.ones(length, np.float32) == 1
    # Up to their first difference both go on alike; from there the longer word must be one letter behind.
    differs, behind = a != b[:, :-1], a != b[:, 1:]
    first = np.where(differs.any(axis=1), differs.argmax(axis=1), length)
    last = np.where(behind.any(axis=1), length - 1 - behind[:, ::-1].argmax(axis=1), -1)
    return last < first


@dataclass
class Block:
    """Words of one length as rows of bytes, with their letter counts ready for products."""

    words: np.ndarray

    def __post_init__(self) -> None:
        counts = _letter_counts(self.words)
        self.used = np.flatnonzero(counts.any(axis=0))
        # Single precision is exact as long as every sum of products is below 2**24.
        self.counts = counts.astype(np.float32 if self.words.shape[1] < 2048 else np.float64)
        self.squares = (self.counts**2).sum(axis=1)


def near_pairs(first: Block, second: Block) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two blocks that are one edit apart; words of the second are as long or one longer."""
    a, b = first.words, second.words
    # With the squared lengths as further columns, the product itself is the squared distance.
    left = np.column_stack([-2 * first.counts[:, second.used], first.squares, np.ones_like(first.squares)])
    right = np.vstack([second.counts[:, second.used].T, np.ones_like(second.squares), second.squares])
    wanted, found = 2 - (b.shape[1] - a.shape[1]), []
    step = max(1, PAIRS_AT_ONCE // len(b))
    for low in range(0, len(a), step):
        i, j = np.divmod(np.flatnonzero(left[low:low + step] @ right == wanted), len(b))
        at_once = max(1, LETTERS_AT_ONCE // b.shape[1])
        for start in range(0, len(i), at_once):
            some_i, some_j = i[start:start + at_once] + low, j[start:start + at_once]
            near = _one_edit(a.take(some_i, axis=0), b.take(some_j, axis=0))
            found.append((some_i[near], some_j[near]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 2


def _best(owner: np.ndarray, other: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct owner: how many others it has, and the most frequent one (the first, if tied)."""
    order = np.lexsort([other, -n[other], owner])
    owners, first, count = np.unique(owner[order], return_index=True, return_counts=True)
    return owners, count, other[order][first]


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The near words of each word in a pair of blocks: how many, and the most frequent one."""
    second, last_id = None, None
    for batch in batches:
        for row in range(batch.num_rows):
            sides = []
            for side in "ab":
                words = batch.column(side)[row]
                ids = words["ids"].values.to_numpy(zero_copy_only=False)
                letters = np.frombuffer(words["letters"].as_buffer(), np.uint8).reshape(len(ids), -1)
                sides.append((ids, letters, words["ns"].values.to_numpy(zero_copy_only=False)))
            (ids_a, a, n_a), (ids_b, b, n_b) = sides
            if ids_b[0] != last_id:  # rows come sorted by their second block
                second, last_id = Block(b), ids_b[0]
            i, j = near_pairs(Block(a), second)
            same = ids_a[0] == ids_b[0]  # a block with itself finds every pair from both ends
            for ids, owner, other, n, letters in [(ids_a, i, j, n_b, b)] + [(ids_b, j, i, n_a, a)] * (not same):
                if len(owner):
                    owners, count, best = _best(owner, other, n)
                    forms = [letters[k].tobytes().decode("latin-1") for k in best]
                    yield pa.record_batch({"id": pa.array(ids[owners]), "n_near": pa.array(count), "form_n": pa.array(n[best]), "form": pa.array(forms, pa.string())})


def near_words(words: DataFrame, groups: int | None = None) -> DataFrame:
    """id, n_near and best (n and form of the most frequent near word) for each row of ``words`` that has near words.

    ``words`` needs a distinct ``id``, a distinct ``word`` of LETTERS, and its count ``n``.  ``groups`` is the number of letter
    classes: more give smaller cells but more of them; the result is the same.  By default it grows with the vocabulary.
    """
    spark = words.sparkSession
    path = scratch_path(spark, "near_words")
    total = words.count()
    groups = groups or max(2, round(math.log2(total + 1) / 4))
    placed = words.select("id", "word", "n", F.length("word").alias("length"), _cell("word", groups).alias("cell"))
    write_state(placed, f"{path}/placed")
    placed = spark.read.parquet(f"{path}/placed")

    fits = F.least(F.lit(BLOCK_WORDS), F.greatest(F.lit(1), F.floor(BLOCK_LETTERS / F.col("length"))))
    cells = placed.groupBy("length", "cell").agg(F.ceil(F.count(F.lit(1)) / F.first(fits)).alias("parts"))
    block = F.struct("length", "cell", F.pmod(F.xxhash64("word"), F.col("parts")).alias("part"))
    # In the order of words, so that the first of tied words is the smallest; Latin-1 has one byte a letter.
    members = F.sort_array(F.collect_list(F.struct("word", "id", "n")))
    blocks = (placed.join(cells, ["length", "cell"]).groupBy(block.alias("block")).agg(members.alias("m"))
              .select("block", F.struct(F.encode(F.array_join("m.word", ""), "ISO-8859-1").alias("letters"), F.col("m.id").alias("ids"), F.col("m.n").alias("ns")).alias("words")))
    write_state(blocks, f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")

    present = blocks.select("block.*")
    counted = present.groupBy("length", "cell").agg(F.collect_list("part").alias("others"))
    moves = F.explode(F.array(*(F.struct(F.lit(up).alias("up"), F.lit(by).cast("long").alias("by")) for up, by in _steps(groups))))
    moved = (present.select("*", moves.alias("move"))
             .select(F.struct("length", "cell", "part").alias("block_a"), (F.col("length") + F.col("move.up")).alias("length"), (F.col("cell") + F.col("move.by")).alias("cell")))
    pairs = (moved.join(counted, ["length", "cell"]).select("block_a", "length", "cell", F.explode("others").alias("part"))
             .select("block_a", F.struct("length", "cell", "part").alias("block_b"))
             .where((F.col("block_a.cell") != F.col("block_b.cell")) | (F.col("block_a.length") != F.col("block_b.length"))
                    | (F.col("block_a.part") <= F.col("block_b.part"))))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // TASK_WORDS)
    compared = (pairs.join(blocks.select(F.col("block").alias("block_a"), F.col("words").alias("a")).hint("merge"), "block_a")
                .repartition(tasks, "block_b")
                .join(blocks.select(F.col("block").alias("block_b"), F.col("words").alias("b")).hint("merge"), "block_b")
                .select("a", "b").mapInArrow(_compare, "id long, n_near long, form_n long, form string"))
    # The most frequent comes first, then the smallest word.
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return compared.groupBy("id").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("id", "n_near", F.struct((-F.col("best.less")).alias("n"), "best.form").alias("best"))


def _with_roots(words: DataFrame, path: str) -> DataFrame:
    """Add ``root``, the end of the chain of forms from each word.

    Each round doubles the length of the chains followed.  Counts grow by DOMINANCE with every form, which bounds the rounds.
    """
    spark = words.sparkSession
    links = words.where("form is not null").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    longest = math.log(most, DOMINANCE) + 1
    for turn in range(math.ceil(math.log2(longest)) if longest > 1 else 0):
        write_state(links, f"{path}/links_{turn}")
        links = spark.read.parquet(f"{path}/links_{turn}")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        links = links.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"))
    return words.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(counts: DataFrame, groups: int | None = None) -> DataFrame:
    """word, form, root, n, n_near and form_n for each row of ``counts`` (distinct ``word`` of LETTERS, and ``n``).

    ``form`` is the most frequent word one edit away (the smallest, if tied), if it occurs DOMINANCE times as often; else it is
    null, as is ``form_n``.  ``root`` follows forms to the last.  Without words nothing is returned.
    """
    spark = counts.sparkSession
    path = scratch_path(spark, "spelling")
    write_state(counts.select("word", "n").withColumn("id", F.monotonically_increasing_id()), f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    dominant = F.col("best.n") >= F.col("n") * DOMINANCE
    found = words.join(near_words(words, groups), "id", "left").select(
        "word", F.when(dominant, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(dominant, F.col("best.n")).alias("form_n"))
    write_state(found, f"{path}/forms")
    return _with_roots(spark.read.parquet(f"{path}/forms"), path).select("word", "form", "root", "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the longer words of all documents."""
    return spelling_variants(document_words(spark.read.parquet(table_path(tables_dir, "documents"))))
