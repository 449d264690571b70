"""Near-duplicate groups by a chosen-path similarity join over word shingles.

A document's set holds its distinct ``width``-word shingles (a shorter text is one
shingle).  Equal sets are folded into one vertex first, so exact copies cost
nothing later.

*Candidates.*  Each vertex carries ``COORDINATES`` minwise tokens.  In every tree a
node picks one or two coordinates, and its members move on to the child named by
their token there: on average 1/0.8 children, so two sets with similarity 0.8
keep meeting in as many nodes per level as they started in.  Nodes with up to
``NODE_ROWS`` members are compared exhaustively on the minwise tokens; larger ones
branch again, all nodes of a level in one Spark job.  Independent trees are
repeated until a pair at the threshold is missed with a probability below 0.001.

*Confirmation.*  Candidate links form clusters.  Their members' full sets are built
again from the texts and compared exactly.  Both searches walk each group from
member to member and compare only with those not reached yet: this finds the
same groups as all pairs would, in nearly linear work where copies abound.
Groups beyond a bounded size are split into blocks (see ``_in_blocks``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tokens import NON_SPACE, lists, mix, per_block, run_bounds, signed, text_blocks, whole_runs, words_of
from tessera.operators.components import connected_components
from tessera.session import scratch_path, table_path, write_state

COORDINATES = 64
TREES = 16
FIRST_LEVELS = 3
MORE_LEVELS = 20
NODE_ROWS = 2000
#: Minwise agreement below which a pair at the threshold is practically never found (3.8 standard deviations).
SLACK = 0.19
#: Shingles compared in one task at most, but for one document's own.
GROUP_SHINGLES = 4_000_000

_SEEDS = np.random.default_rng(11).integers(1, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)
_NO_ID = 2**63 - 1


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = words_of(texts, NON_SPACE)
    hashes, n = words.hashes, len(words.hashes)
    rolled = np.zeros(max(0, n - width + 1), np.uint64)
    for i in range(width):
        rolled = mix(rolled + hashes[i:i + len(rolled)])
    for start, stop in zip(words.offsets[:-1], words.offsets[1:]):
        if stop - start >= width:
            yield np.unique(rolled[start:stop - width + 1])
        elif stop > start:
            short = np.array([stop - start], np.uint64)
            for h in hashes[start:stop]:
                short = mix(short + h)
            yield short
        else:
            yield hashes[:0]


def _profile(width: int) -> Callable:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        n, keys, tokens = [], [], []
        for s in shingle_sets(batch.column("text"), width):
            n.append(len(s))
            keys.append(int(signed(mix(np.array([mix(s).sum() + np.uint64(len(s))], np.uint64)))[0]) if len(s) else None)
            least = [np.min((s[i:i + 4096] * _SEEDS[:, None]) >> np.uint64(32), axis=1) for i in range(0, len(s), 4096)]
            tokens.append(np.min(least, axis=0).astype(np.uint32).tobytes() if least else None)
        return pa.record_batch({"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "n_shingles": pa.array(n, pa.int64()),
                                "vertex": pa.array(keys, pa.int64()), "tokens": pa.array(tokens, pa.binary())})
    return run


def _token_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, COORDINATES)


def _children(nodes: np.ndarray, at: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Move members (rows ``at`` of ``tokens``) of ``nodes`` to the children of one or two coordinates."""
    draw = mix(nodes)
    first = (draw % np.uint64(COORDINATES)).astype(np.int64)
    step = ((draw >> np.uint64(8)) % np.uint64(COORDINATES - 1)).astype(np.int64) + 1
    two = (draw >> np.uint64(40)) % np.uint64(4) == 0
    nodes, at = np.concatenate([nodes, nodes[two]]), np.concatenate([at, at[two]])
    coordinate = np.concatenate([first, (first + step)[two] % COORDINATES])
    return mix(nodes * np.uint64(3) + mix((coordinate.astype(np.uint64) << np.uint64(32)) | tokens[at, coordinate])), at


def _plant(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vertex's nodes on the first levels of all trees."""
    for batch in batches:
        tokens = _token_matrix(batch.column("tokens"))
        at = np.tile(np.arange(len(tokens)), TREES)
        nodes = np.repeat(mix(np.arange(1, TREES + 1, dtype=np.uint64)), len(tokens))
        for _ in range(FIRST_LEVELS):
            nodes, at = _children(nodes, at, tokens)
        yield pa.record_batch({"node": pa.array(signed(nodes)), "vertex": batch.column("vertex").take(pa.array(at))})


def _grow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One level more below the given nodes."""
    for batch in batches:
        nodes = batch.column("node").to_numpy().view(np.uint64)
        nodes, at = _children(nodes, np.arange(len(nodes)), _token_matrix(batch.column("tokens")))
        yield pa.record_batch({"node": pa.array(signed(nodes)), "vertex": batch.column("vertex").take(pa.array(at))})


def _walk(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Links that connect everything ``linked`` connects: each member is compared with those not reached yet."""
    left, right, rest = [], [], np.arange(n)
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            x = queue.pop()
            near = linked(x, rest)
            found = rest[near]
            rest = rest[~near]
            left += [x] * len(found)
            right += found.tolist()
            queue += found.tolist()
    return left, right


def _links(vertices: np.ndarray, left: list[int], right: list[int]) -> pa.RecordBatch:
    return pa.record_batch({"src": pa.array(vertices[left]), "dst": pa.array(vertices[right])})


def _similar_tokens(threshold: float) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "node"):
            vertices, tokens = table.column("vertex").to_numpy(), _token_matrix(table.column("tokens"))
            bounds = run_bounds(table.column("node").to_numpy())
            for start, stop in zip(bounds[:-1], bounds[1:]):
                own = tokens[start:stop]
                left, right = _walk(stop - start, lambda x, rest: (own[rest] == own[x]).mean(axis=1) >= threshold - SLACK)
                if left:
                    yield _links(vertices[start:stop], left, right)
    return run


def _similar_sets(percent: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "part"):
            vertices, sets = table.column("vertex").to_numpy(), table.column("shingles").combine_chunks()
            bounds = run_bounds(table.column("part").to_numpy())
            for start, stop in zip(bounds[:-1], bounds[1:]):
                own = sets.slice(start, stop - start)
                sizes = np.diff(own.offsets.to_numpy())
                names, codes = np.unique(own.flatten().to_numpy(), return_inverse=True)
                first = np.concatenate([[0], np.cumsum(sizes)])
                marks = np.zeros(len(names), bool)

                def linked(x: int, rest: np.ndarray) -> np.ndarray:
                    marks[:] = False
                    marks[codes[first[x]:first[x + 1]]] = True
                    shared = np.add.reduceat(marks[codes], first[:-1], dtype=np.int64)[rest]
                    return 100 * shared >= percent * (sizes[rest] + sizes[x] - shared)

                left, right = _walk(stop - start, linked)
                if left:
                    yield _links(vertices[start:stop], left, right)
    return run


def _in_blocks(members: DataFrame, group: str, blocks: str) -> DataFrame:
    """Split groups into ``blocks`` parts each; part 0's members join every other part of their group."""
    own = F.pmod(F.xxhash64("vertex"), F.col(blocks))
    parts = F.when(own == 0, F.sequence(F.lit(0), F.col(blocks) - 1)).otherwise(F.array(own))
    return members.withColumn("part", F.explode(parts)).withColumn("part", F.xxhash64(group, "part"))


def _clustered(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key).sortWithinPartitions(key)


def _candidate_links(vertices: DataFrame, threshold: float, path: str) -> DataFrame:
    spark = vertices.sparkSession
    members = vertices.mapInArrow(_plant, "node long, vertex long")
    small = []
    for level in range(MORE_LEVELS + 1):
        write_state(members, f"{path}/level_{level}")
        members = spark.read.parquet(f"{path}/level_{level}")
        sizes = members.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        write_state(sizes, f"{path}/sizes_{level}")
        sizes = spark.read.parquet(f"{path}/sizes_{level}")
        last = level == MORE_LEVELS
        small.append(members.join(sizes if last else sizes.where(F.col("n") <= NODE_ROWS), "node"))
        large = sizes.where(F.col("n") > NODE_ROWS)
        if last or large.isEmpty():
            break
        members = (members.join(large.select("node"), "node").join(vertices, "vertex")
                   .mapInArrow(_grow, "node long, vertex long"))
    found = small[0]
    for more in small[1:]:
        found = found.unionByName(more)
    found = _in_blocks(found.withColumn("blocks", F.ceil(F.col("n") / NODE_ROWS)), "node", "blocks")
    found = found.select(F.col("part").alias("node"), "vertex").join(vertices, "vertex")
    return _clustered(found, "node").mapInArrow(_similar_tokens(threshold), "src long, dst long")


def _confirmed_links(clusters: DataFrame, docs: DataFrame, width: int, percent: int, path: str) -> DataFrame:
    """Exact links within clusters (cluster, vertex, doc_id, text_key of one document each)."""
    spark = docs.sparkSession

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                sets = list(shingle_sets(block.column("text"), width))
                yield pa.record_batch({"cluster": block.column("cluster"), "vertex": block.column("vertex"),
                                       "shingles": lists(signed(np.concatenate(sets)), np.concatenate([[0], np.cumsum([len(s) for s in sets])]))})

    sets = (docs.join(clusters, ["doc_id", "text_key"]).select("cluster", "vertex", "text")
            .mapInArrow(build, "cluster long, vertex long, shingles array<long>"))
    write_state(sets, f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    size = sets.groupBy("cluster").agg(F.ceil(F.sum(F.size("shingles")) / GROUP_SHINGLES).alias("blocks"))
    write_state(size, f"{path}/blocks")
    size = spark.read.parquet(f"{path}/blocks")
    compare = _similar_sets(percent)
    parts = _in_blocks(sets.join(size, "cluster"), "cluster", "blocks").select("part", "vertex", "shingles")
    write_state(_clustered(parts, "part").mapInArrow(compare, "src long, dst long"), f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    split = size.where("blocks > 1")
    if split.isEmpty():
        return links
    # In a split cluster, what lies outside its largest component still has to meet every other block.
    labels = connected_components(links, f"{path}/split")
    placed = (sets.join(split, "cluster").join(labels, "vertex", "left")
              .withColumn("label", F.coalesce("label", "vertex")))
    largest = (placed.groupBy("cluster", "label").count().groupBy("cluster")
               .agg(F.max(F.struct("count", "label"))["label"].alias("main")))
    outside = placed.join(largest, "cluster").where("label <> main")
    loose = outside.groupBy("cluster").agg(F.ceil(F.sum(F.size("shingles")) / GROUP_SHINGLES).alias("loose"))
    own = F.pmod(F.xxhash64("vertex"), F.col("blocks"))
    row = F.pmod(F.xxhash64("vertex", F.lit(1)), F.col("loose"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    pairs = (outside.join(loose, "cluster").withColumn("i", row).withColumn("j", every("blocks"))
             .unionByName(placed.join(loose, "cluster").withColumn("j", own).withColumn("i", every("loose")), allowMissingColumns=True)
             .select(F.xxhash64("cluster", "i", "j").alias("part"), "vertex", "shingles"))
    return links.unionByName(_clustered(pairs, "part").mapInArrow(compare, "src long, dst long"))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` with its near-duplicate group.

    Documents are linked when ``100 * intersection >= percent * union`` of their shingle
    sets.  ``component_id`` is the smallest doc_id in the group, ``kept`` marks the document
    that has it.  Texts that are null or hold no words are linked with nothing.  Rows
    without a doc_id take part in groups; if no row of their group has an id,
    component_id is null and they are kept.  Repeated rows get equal results.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "near_duplicates")
    docs = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    profiles = docs.mapInArrow(per_block(_profile(width)), "doc_id long, text_key long, n_shingles long, vertex long, tokens binary")
    write_state(profiles, f"{path}/profiles")
    profiles = spark.read.parquet(f"{path}/profiles")
    vertices = (profiles.where("vertex is not null").groupBy("vertex")
                .agg(F.min(F.struct("doc_id", "text_key", "tokens")).alias("one")).select("vertex", "one.*"))
    write_state(vertices, f"{path}/vertices")
    vertices = spark.read.parquet(f"{path}/vertices")

    links = _candidate_links(vertices.select("vertex", "tokens"), percent / 100, path)
    clusters = connected_components(links, f"{path}/clusters").withColumnRenamed("label", "cluster")
    clusters = clusters.join(vertices.drop("tokens"), "vertex")
    links = _confirmed_links(clusters, docs, width, percent, path)
    groups = connected_components(links, f"{path}/groups").join(vertices.select("vertex", "doc_id"), "vertex")
    least = groups.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    write_state(groups.join(least, "label").select("vertex", "component_id"), f"{path}/result")
    linked = spark.read.parquet(f"{path}/result")
    alone = vertices.join(linked, "vertex", "left").select("vertex", F.coalesce("component_id", "doc_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    known = lambda c: F.when(c != _NO_ID, c)
    return (profiles.drop("tokens").join(alone, "vertex", "left")
            .select(known(F.col("doc_id")).alias("doc_id"), "n_shingles", known(component).alias("component_id"),
                    (F.col("doc_id") == component).alias("kept")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles."""
    return near_duplicate_groups(spark.read.parquet(table_path(tables_dir, "documents")), width=4)
