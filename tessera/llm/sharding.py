"""Even shards that keep linked documents together, by balanced label propagation.

Documents that share a link key are neighbours, so a key stands for all links among its documents
without listing pairs; for a table of edges, give both ends of an edge its number.  Equal texts always go together
and count as one node.  Every node starts with a label, its shard, drawn at random.  In each round

* a key takes the label that most of its documents have, less what that shard already holds;
* a node hears its keys, rare keys louder than common ones, and wants to move to the winner;
* a shard lets in as many of these documents as it has room for.

Nodes without neighbours wait until the end and fill the shards evenly.  Row counts are then made exact:
documents are lined up by label, those without neighbours at both ends of each label, and the
line is cut into runs whose lengths differ by one row at most.  So a cut parts neighbours only where no
other rows could fill the gap.  Everything is DataFrame expressions; the text is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import scratch_path, table_path, write_state

ROUNDS = 4
#: Rows that are numbered in one task; longer stretches of the line are split.
STRETCH = 50_000
#: Keys on more than a thousand rows and on more than this part of all rows are broadcast; there are fewer than its inverse.
COMMON = 1e-4
_UNIT = float(1 << 30)


def _chance(*of: str | Column) -> Column:
    """A number from 0 up to 1, drawn by a hash."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 30)) / _UNIT


def _look_up(rows: DataFrame, table: DataFrame, key: str, n: int) -> DataFrame:
    """Inner join with a table that has one row for each key and counts the key's rows in ``holders``.

    Rows with a common key stay where they are, so that no task gets all of them.
    """
    is_common = F.col("holders") > max(1000, n * COMMON)
    common = F.broadcast(table.where(is_common))
    others = rows.join(F.broadcast(common.select(key)), key, "left_anti").join(table.where(~is_common), key)
    return rows.join(common, key).unionByName(others)


def _at_label(values: list[float], label: str) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.col(label) + 1).cast("int"))


def _by_label(nodes: DataFrame, label: str, shards: int) -> list[float]:
    """The number of rows for each label: one value for each shard."""
    found = dict(nodes.groupBy(label).agg(F.sum("holders")).collect())
    return [float(found.get(i, 0)) for i in range(shards)]


def _propagate(nodes: DataFrame, links: DataFrame, n: int, shards: int, path: str) -> DataFrame:
    """``nodes`` (node, holders, label) with the labels that they have after ROUNDS rounds."""
    spark, room_for = nodes.sparkSession, max(1, n) / shards
    for turn in range(ROUNDS):
        held = _by_label(nodes, "label", shards)
        labelled = links.join(nodes.select("node", "label", F.col("holders").alias("rows")), "node")
        votes = labelled.groupBy("key", "label").agg(F.sum("rows").alias("rows"), F.first("holders").alias("holders"))
        heard = F.col("rows") / F.sum("rows").over(Window.partitionBy("key")) - _at_label([h / room_for for h in held], "label")
        winners = (votes.withColumn("heard", heard).groupBy("key")
                   .agg(F.max(F.struct("heard", (-F.col("label")).alias("least"), "label"))["label"].alias("wanted"), F.first("holders").alias("holders")))
        wishes = (_look_up(links.select("node", "key"), winners, "key", n).groupBy("node", "wanted").agg(F.sum(1 / F.col("holders")).alias("weight"))
                  .groupBy("node").agg(F.max(F.struct("weight", (-F.col("wanted")).alias("least"), "wanted"))["wanted"].alias("wanted")))
        write_state(nodes.join(wishes, "node", "left").withColumn("wanted", F.coalesce("wanted", "label")), f"{path}/wishes_{turn}")
        nodes = spark.read.parquet(f"{path}/wishes_{turn}")
        free = [max(0.0, room_for - h) for h in held]
        fits = (F.col("wanted") != F.col("label")) & (F.col("holders") <= _at_label(free, "wanted"))
        coming = _by_label(nodes.where(fits), "wanted", shards)
        let_in = _at_label([min(1.0, f / c) if c else 1.0 for f, c in zip(free, coming)], "wanted")
        moves = fits & (_chance("node", F.lit(turn)) < let_in)
        nodes = nodes.select("node", "holders", F.when(moves, F.col("wanted")).otherwise(F.col("label")).alias("label"))
    return nodes


def balanced_shards(docs: DataFrame, shards: int = 24, links: Column | None = None) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; ``links`` is an array of link keys, null or empty for documents whose only
    neighbours are those with the same text.  Shards' row counts differ by one at most and slots count from 0 without gaps.
    ``size`` is the text's UTF-8 bytes plus 8.  Null texts have size 8 and a null text_crc32, and are not equal to one
    another.  Repeated rows are placed each; without rows nothing is returned.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "sharding")
    text = F.col("text").cast("binary")
    keys = F.array().cast("array<bigint>") if links is None else F.transform(F.coalesce(links, F.array()), lambda k: F.when(k.isNotNull(), F.xxhash64(k)))
    rows = docs.select("doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("node"), F.array_compact(keys).alias("keys"),
                       F.monotonically_increasing_id().alias("row"))
    write_state(rows.withColumn("node", F.coalesce("node", F.xxhash64("row", F.lit("no text")))), f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    n = rows.count()

    # Links of nodes, without keys that only one node has.
    links_of = rows.select("node", F.explode("keys").alias("key")).distinct()
    write_state(links_of, f"{path}/keys")
    links_of = spark.read.parquet(f"{path}/keys")
    shared = links_of.groupBy("key").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    write_state(_look_up(links_of, shared, "key", n), f"{path}/links")
    links_of = spark.read.parquet(f"{path}/links")

    nodes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("holders"))
    linked = links_of.select("node", F.lit(True).alias("linked")).distinct()
    nodes = nodes.join(linked, "node", "left").withColumn("linked", F.col("linked").isNotNull() | (F.col("holders") > 1))
    write_state(nodes.withColumn("label", F.pmod("node", F.lit(shards))), f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")
    write_state(_propagate(nodes.where("linked").drop("linked"), links_of, n, shards, path), f"{path}/labels")
    settled = spark.read.parquet(f"{path}/labels")

    # Nodes without neighbours go where room is left.
    room = [max(0.0, n / shards - held) for held in _by_label(settled, "label", shards)]
    ends = [sum(room[:i + 1]) / (sum(room) or 1) for i in range(shards - 1)]
    filling = F.size(F.filter(F.array(*map(F.lit, ends)).cast("array<double>"), lambda end: end <= _chance("node", F.lit("fill")))).cast("long")
    single = nodes.where("not linked").select("node", "holders", filling.alias("label"), F.when(_chance("node") < 0.5, -1).otherwise(1).alias("side"))
    placed = _look_up(rows.drop("keys"), settled.withColumn("side", F.lit(0)).unionByName(single), "node", n)

    # The line: by label, side, stretches of the nodes' range, then parts of nodes that are too long for one task.
    stretches = max(1, n // (shards * STRETCH))
    place = {"stretch": F.floor((F.col("node") / 2.0**64 + 0.5) * stretches),
             "part": F.when(F.col("holders") > STRETCH, 1 + F.pmod(F.xxhash64("row"), F.ceil(F.col("holders") / STRETCH))).otherwise(0)}
    write_state(placed.withColumns(place), f"{path}/line")
    line, where = spark.read.parquet(f"{path}/line"), ["label", "side", "stretch", "part"]
    counts = line.groupBy(*where).agg(F.count(F.lit(1)).alias("n"))
    before = counts.select(*where, (F.sum("n").over(Window.orderBy(*where)) - F.col("n")).alias("before"))
    at = F.col("before") + F.row_number().over(Window.partitionBy(*where).orderBy("node", "doc_id", "row")) - 1
    return (line.join(F.broadcast(before), where).withColumn("at", at)
            .withColumn("shard", F.expr(f"at * {shards} div {max(1, n)}").cast("int"))
            .withColumn("slot", F.col("at") - F.expr(f"(shard * {n}L + {shards - 1}) div {shards}"))
            .select("doc_id", "size", "text_crc32", "shard", "slot"))


def shared_sentences() -> Column:
    """Link keys of a text: one for each of its sentences, so any two texts with a sentence in common are neighbours."""
    sentences = F.transform(F.split("text", r"[.!?\n]+"), lambda s: F.lower(F.trim(s)))
    return F.array_distinct(F.transform(F.filter(sentences, lambda s: s != ""), lambda s: F.xxhash64(s)))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards with even row counts; equal texts, and where possible near copies, together."""
    placed = balanced_shards(spark.read.parquet(table_path(tables_dir, "documents")), 24, shared_sentences())
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
