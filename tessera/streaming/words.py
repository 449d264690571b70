"""Running word counts over a stream of scanned text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import words as W
from tessera.plans.sql_fragments import COUNTS, NORMED, TOKENS
from tessera.session import write_state
from tessera.sources.tables import SCHEMAS
from tessera.streaming.common import batch_path, read_stream, run_to_completion


def stream_word_counts(spark: SparkSession, source_dir: str, lines_dir: str, checkpoint_dir: str,
                       files_per_trigger: int | None = 1) -> DataFrame:
    """word, n: running counts of the current corpus lines.

    The current line of each (book_id, line_no), the earliest ingested, is a streaming
    aggregation in the checkpointed state store, so a restart loses and repeats nothing.
    Each micro-batch normalizes the lines it touched and writes them to a folder of its own; the
    counts are taken over the latest version of every line.
    """
    lines = read_stream(spark, source_dir, SCHEMAS["text_lines"], files_per_trigger)
    first = F.min(F.struct("ingested_at", F.col("line").isNull().alias("no_line"), "line")).alias("first")

    def sink(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("book_id", "line_no", F.col("first.line").alias("line"))
        W.normalized_lines(touched).write.mode("overwrite").parquet(batch_path(lines_dir, batch_id))

    run_to_completion(lines.groupBy("book_id", "line_no").agg(first).writeStream.outputMode("update")
                      .foreachBatch(sink).option("checkpointLocation", checkpoint_dir))
    return running_counts(spark, lines_dir)


def running_counts(spark: SparkSession, lines_dir: str) -> DataFrame:
    """word, n over the lines written so far."""
    versions = spark.read.parquet(lines_dir)
    latest = versions.groupBy("book_id", "line_no").agg(F.max(F.struct("epoch", "norm")).alias("latest"))
    return W.word_counts(W.tokens(latest.select("latest.norm"), []))


KEY = ["book_id", "line_no"]
#: Lines of a book whose versions are stored together, and the number of such folders.
BLOCK_LINES, FOLDERS = 4096, 64
#: Every so many micro-batches the changes so far are added up into a new total.
TOTAL_EVERY = 16


def stream_revised_word_counts(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                               files_per_trigger: int | None = 1) -> DataFrame:
    """word, n: counts over the latest version of every line, corrected as lines are re-ingested.

    A micro-batch looks up the stored versions of the lines it brings, in the folders that hold their books' blocks.  Where a
    line is newer, it takes the old version's words off the counts and adds the new one's.  All folders are named by
    the micro-batch, so a replay after a restart rewrites them instead of counting twice.
    """
    lines = read_stream(spark, source_dir, SCHEMAS["text_lines"], files_per_trigger)
    newest = F.max(F.struct("ingested_at", "line"))
    folder = F.pmod(F.xxhash64("book_id", F.floor(F.col("line_no") / BLOCK_LINES)), F.lit(FOLDERS)).cast("int")

    def revise(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.groupBy(*KEY).agg(newest.alias("new")).withColumn("folder", folder).persist()
        if batch_id:
            touched = [r["folder"] for r in incoming.select("folder").distinct().collect()]  # at most FOLDERS rows
            stored = spark.read.parquet(f"{state_dir}/lines").where((F.col("epoch") < batch_id) & F.col("folder").isin(touched))
            versions = stored.join(incoming.select(*KEY), KEY, "left_semi").groupBy(*KEY).agg(newest.alias("old"))
            latest = incoming.join(versions, KEY, "left").where("old IS NULL OR new > old")
        else:
            latest = incoming.withColumn("old", F.lit(None).cast(incoming.schema["new"].dataType))
        (latest.select(*KEY, "new.*", "folder").repartition("folder").write.mode("overwrite")
               .partitionBy("folder").parquet(batch_path(f"{state_dir}/lines", batch_id)))
        changes = latest.select(F.explode(F.array(F.struct(F.col("new.line").alias("line"), F.lit(1).alias("sign")),
                                                  F.struct(F.col("old.line").alias("line"), F.lit(-1).alias("sign")))).alias("c")).select("c.*")
        counted = [W.word_counts(W.tokens(W.normalized_lines(changes.where(F.col("sign") == sign).select("line")), []))
                   .withColumn("n", F.col("n") * sign) for sign in (1, -1)]
        write_state(_summed(counted[0].unionByName(counted[1])), batch_path(f"{state_dir}/changes", batch_id))
        if batch_id % TOTAL_EVERY == TOTAL_EVERY - 1:
            write_state(revised_counts(spark, state_dir, batch_id), batch_path(f"{state_dir}/totals", batch_id))
        incoming.unpersist()

    run_to_completion(lines.writeStream.foreachBatch(revise).option("checkpointLocation", checkpoint_dir))
    last = spark.read.parquet(f"{state_dir}/changes").agg(F.max("epoch")).first()[0]
    return revised_counts(spark, state_dir, last)


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("word").agg(F.sum("n").alias("n")).where("n != 0")


def revised_counts(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
    """word, n after a micro-batch: the last total before it and the changes since."""
    total = (batch_id // TOTAL_EVERY) * TOTAL_EVERY - 1
    counts = spark.read.parquet(f"{state_dir}/changes").where(F.col("epoch").between(total + 1, batch_id)).select("word", "n")
    if total >= 0:
        counts = counts.unionByName(spark.read.parquet(batch_path(f"{state_dir}/totals", total)).select("word", "n"))
    return _summed(counts)


#: The same counts in one statement over the whole table.
REVISED_WORD_COUNTS_SQL = "WITH " + ",".join(["""
corpus AS (
  SELECT book_id, line_no, line FROM (
    SELECT *, row_number() OVER (PARTITION BY book_id, line_no ORDER BY ingested_at DESC, line DESC NULLS LAST) AS rn_
    FROM text_lines) WHERE rn_ = 1
)""", NORMED, TOKENS, COUNTS]) + " SELECT word, n FROM counts"
