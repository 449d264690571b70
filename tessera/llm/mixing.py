"""Mix sources of documents to target weights, in blocks of a fixed number of words.

Documents are dealt to output shards by a hash, so every shard draws its documents, and with them its
share of each source, at random.  Inside a shard, each source's documents form a stream of words that is cut
into blocks.  A pseudorandom permutation places these blocks in a row; the mix walks along that row, and starts over at its
end, until it has taken the source's number of blocks.  The blocks taken from all sources are put into slots in a
hashed order, and the words of each block are joined in their slot.

All of this happens where a shard's documents are, so texts are shuffled once.  Permutations are arithmetic on
block numbers, and everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import scratch_path, table_path, write_state

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 64
#: Blocks of documents that a shard gets, on average.
SHARD_BLOCKS = 4096
ADDED = ("size", "source_size", "target", "shard", "pieces")
WORD = r"[^\x20\x09-\x0D]+"
#: Multipliers of the permutations; a prime that does not divide the length is coprime to it.
PRIMES = (1_000_003, 7_368_787, 15_485_863)


def _shuffled(x: Column, n: Column) -> Column:
    """A bijection of 0 .. n-1, for n up to 5 * 10**11."""
    factor = F.lit(1).cast("long")
    for prime in PRIMES:  # a remainder of 1 or n-1 would leave neighbours together
        factor = F.when((prime % n > 1) & (prime % n < n - 1), F.lit(prime)).otherwise(factor)
    return F.pmod(x * (factor % n) + F.floor(n / 3), n)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to source, source_size: the words each source gives to the mix.

    Sources in code point order, null last, get the weights in turn and share the total size by
    weight.  No target exceeds MOST_REPEATS times the source; the excess goes to the
    others by weight.  With sources ordered by the level at which they are full, that level is the
    first one reached when all before are full and the rest share what remains.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    most = F.col("source_size") * MOST_REPEATS
    weighted = sizes.withColumn("weight", weight).withColumn("full", most / F.col("weight"))
    order = Window.orderBy("full", F.asc_nulls_last("source"))
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(total) - (F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - most)) / F.sum("weight").over(rest)
    levels = weighted.withColumn("level", level)
    reached = F.min(F.when(F.col("level") <= F.col("full"), F.struct("full", "level"))).over(total)["level"]
    return levels.select("source", "source_size", F.least(most.cast("double"), reached * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Every row of ``docs`` with size, source_size, target, its shard and ``pieces``, the words the mix takes.

    A piece says that ``n_words`` words from ``first_word`` (counted from 0) are taken ``copies`` times; ``block`` is the number of
    their block in the shard's stream of the source, and ``place`` where they start in it.  ``docs`` needs ``doc_id``, ``text`` and
    ``source``; other columns are kept unless named like an added one.  Null and empty texts have no words and no pieces; a
    null source is a source of its own; repeated rows are separate documents.  The same input always gives the same mix.
    """
    spark = docs.sparkSession
    # Given columns get names of their own, so that none clashes with a working column.
    given = {c: f"given_{i}" for i, c in enumerate(docs.columns)}
    doc_id, text, source = (F.col(given[c]) for c in ("doc_id", "text", "source"))
    sized = docs.toDF(*given.values()).withColumns({
        "size": F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"), "source": source,
        "key": F.coalesce(F.concat(F.lit("="), source), F.lit("")), "turn": F.xxhash64(doc_id, text)})
    path = scratch_path(spark, "mixing")
    write_state(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights), f"{path}/targets")
    targets = spark.read.parquet(f"{path}/targets")
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    plan = targets.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"), "source_size", "target")

    shards = -(-total // (SHARD_BLOCKS * block_words)) or 1
    stream = Window.partitionBy("shard", "key")
    until_here = stream.orderBy("turn", doc_id, "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dealt = (sized.drop("source").withColumn("shard", F.pmod("turn", F.lit(shards))).repartition("shard")
             .withColumns({"start": F.sum("size").over(until_here) - F.col("size"), "blocks": F.ceil(F.sum("size").over(stream) / block_words)})
             .join(plan, "key"))
    # Each shard rounds up or down by a hash, so that roundings cancel out over all shards.
    chance = F.pmod(F.xxhash64("shard", "key"), F.lit(1 << 20)) / (1 << 20)
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size") * F.col("blocks")).otherwise(0)
    taken = F.least(F.floor(wanted + (F.lit(0.5) if shards == 1 else chance)), F.col("blocks") * MOST_REPEATS)

    def piece(block: Column) -> Column:
        low = F.greatest(block * block_words, F.col("start"))
        high = F.least((block + 1) * block_words, F.col("start") + F.col("size"))
        copies = F.greatest(F.lit(0), F.ceil((F.col("taken") - _shuffled(block, F.col("blocks"))) / F.col("blocks")))
        return F.struct((low - F.col("start")).alias("first_word"), (high - low).alias("n_words"), copies.alias("copies"),
                        block.alias("block"), (low - block * block_words).alias("place"))

    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = F.when(F.col("size") > 0, F.transform(F.sequence(F.floor(F.col("start") / block_words), last), piece))
    return (dealt.withColumn("taken", taken).withColumn("pieces", F.filter(F.coalesce(pieces, F.array()), lambda p: p["copies"] > 0))
            .select(*(F.col(given[c]).alias(c) for c in docs.columns if c not in ADDED), *ADDED))


def _stretches(spans: Column) -> Column:
    """The words of ``text`` in each span (first, n), joined by spaces."""
    def cut(words: Column) -> Column:
        return F.transform(spans, lambda s: F.array_join(F.slice(words, (s["first"] + 1).cast("int"), s["n"].cast("int")), " "))

    # Inside a one-element array the words are extracted once for all spans.
    return F.transform(F.array(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))), cut)[0]


def mixed_texts(mix: DataFrame) -> DataFrame:
    """The mix as documents: one row for each unbroken run of words that a pass over a document takes.

    A document that a pass takes whole keeps its text as it is; otherwise words are joined by spaces.
    """
    passes = mix.withColumn("_pass", F.explode(F.sequence(F.lit(1), F.lit(MOST_REPEATS))))
    now = F.filter("pieces", lambda p: p["copies"] >= F.col("_pass"))
    starts, ends = F.transform("_now", lambda p: p["first_word"]), F.transform("_now", lambda p: p["first_word"] + p["n_words"])
    # A run starts where no piece ends, and ends where none starts.
    runs = F.zip_with(F.array_except(starts, ends), F.array_except(ends, starts), lambda a, b: F.struct(a.alias("first"), (b - a).alias("n")))
    whole = F.element_at("_runs", 1)["n"] == F.col("size")
    return (passes.withColumn("_now", now).where(F.size("_now") > 0).withColumn("_runs", runs)
            .withColumn("text", F.explode(F.when(whole, F.array("text")).otherwise(_stretches(F.col("_runs"))))))


def mixed_shards(mix: DataFrame) -> DataFrame:
    """The mix as output shards: shard, slot, source and text of every block, each shard whole and in order in one partition.

    Where a block goes on with another document, a new line starts.
    """
    spans = F.transform("pieces", lambda p: F.struct(p["first_word"].alias("first"), p["n_words"].alias("n")))
    zipped = F.arrays_zip(F.col("pieces.block").alias("block"), F.col("pieces.copies").alias("copies"), F.col("pieces.place").alias("place"), _stretches(spans).alias("text"))
    pieces = mix.where(F.size("pieces") > 0).select("shard", "source", F.explode(zipped).alias("p")).select("shard", "source", "p.*")
    parts = F.sort_array(F.collect_list(F.struct("place", "text")))
    blocks = (pieces.groupBy("shard", "source", "block").agg(F.first("copies").alias("copies"), F.array_join(parts["text"], "\n").alias("text"))
              .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))))
    order = Window.partitionBy("shard").orderBy(F.xxhash64("source", "block", "copy"), "source", "block", "copy")
    return blocks.select("shard", (F.row_number().over(order) - 1).alias("slot"), "source", "text")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target.

    The mix itself is written under the checkpoint folder, as output shards.
    """
    mix = mix_sources(spark.read.parquet(table_path(tables_dir, "documents")))
    mixed_shards(mix).write.option("compression", "zstd").parquet(scratch_path(spark, "mixed_shards"))
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, p: total + p["n_words"] * p["copies"])
    return mix.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))
