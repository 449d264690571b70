"""Prepare a document corpus for training: clean, deduplicate, decontaminate, mix and shard.

``STAGES`` lists the steps in order.  Each takes (spark, docs, tables_dir) and returns the documents it
kept, with the columns of the documents table; the last adds the shard and slot of each
document.  Documents without an id or a text are kept like others; of repeated rows one stays.  ``run`` applies them to the documents table and writes every stage's result under the
checkpoint folder, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontaminate import contamination
from tessera.llm.mixing import mix_sources, mixed_texts
from tessera.llm.near_duplicates import near_duplicate_groups
from tessera.llm.sharding import balanced_shards, shared_sentences
from tessera.llm.toxicity import learn_toxicity, without_toxic
from tessera.session import scratch_path, table_path


def _row_key() -> Column:
    """Names a row by its content, so that rows without an id or with a repeated one are told apart."""
    return F.xxhash64("doc_id", "text")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(_row_key().alias("doc_id"), "text")


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is not among the doc_ids of ``keys``."""
    rejected = keys.select(F.col("doc_id").alias("rejected")).distinct()
    keyed = docs.select(_row_key().alias("key"), F.struct("*").alias("document"))
    return keyed.join(rejected, F.col("key") == F.col("rejected"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a tagger trained on the labels table does not find toxic."""
    return without_toxic(docs, learn_toxicity(docs, spark.read.parquet(table_path(tables_dir, "labels"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of copies and near copies, and one of repeated rows."""
    groups = near_duplicate_groups(_keyed(docs))
    return _without(docs, groups.where(~F.col("kept"))).dropDuplicates(["key"]).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark table."""
    found = contamination(_keyed(docs), spark.read.parquet(table_path(tables_dir, "benchmark")))
    return _without(docs, found.where("contaminated")).select("document.*")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The words that bring the sources to their target weights; a document taken twice comes twice."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("document")
    mixed = mixed_texts(mix_sources(docs.select("doc_id", "source", "text", others)))
    columns = {c: F.col("document")[c] for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast("long")
    return mixed.select(*(columns[c].alias(c) for c in docs.columns))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their size, text_crc32, shard and slot, linked texts together; these replace columns of the same name."""
    path = scratch_path(spark, "numbered_documents")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")).write.parquet(path)
    numbered = spark.read.parquet(path)
    placed = balanced_shards(numbered.select(F.col("row").alias("doc_id"), "document.text"), links=shared_sentences())
    added = [c for c in placed.columns if c != "doc_id"]
    return (numbered.join(placed.withColumnRenamed("doc_id", "row"), "row")
            .select(*(F.col("document")[c].alias(c) for c in docs.columns if c not in added), *added))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over the documents table."""
    path = scratch_path(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
