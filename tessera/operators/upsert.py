"""A table of current ratings that batches are merged into as they arrive."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.ratings import current_ratings, valid_ratings

_LOG = "version BIGINT, folder STRING"


class RatingsTable:
    """One current rating per user and item, in a folder on shared storage.

    A merge writes the whole new table and what every merged batch changed to a folder of
    its own and then adds that folder to the log.  Only this last step makes the
    merge count: after a stop, the same batch can be merged again.  Batches that
    were merged before are ignored.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def _latest(self) -> tuple[int, str | None]:
        try:
            log = self.spark.read.schema(_LOG).parquet(f"{self.root}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, None
        last = log.orderBy(F.desc("version")).first()
        return (last["version"], last["folder"]) if last else (0, None)

    def merge(self, rating_lines: DataFrame) -> None:
        """Merge raw lines of one or more whole batches, as if one by one in order of arrival."""
        version, folder = self._latest()
        merged = stored = None
        if folder:
            merged, stored = self.spark.read.parquet(f"{folder}/batches"), self.spark.read.parquet(f"{folder}/ratings")
            rating_lines = rating_lines.join(merged, "batch_id", "left_anti")
        batches = self._changes(rating_lines, stored)
        if merged:
            batches = batches.unionByName(merged)
        ratings = current_ratings(valid_ratings(rating_lines))
        if folder:
            both = ratings.unionByName(stored)
            latest = F.max(F.struct("rated_at", "received_at", "batch_id", "line_no", "rating")).alias("latest")
            ratings = (both.groupBy("user_id", "item_id").agg(latest, F.sum("n_ratings").alias("n_ratings"))
                           .select("user_id", "item_id", "latest.*", "n_ratings"))
        new = f"{self.root}/{uuid.uuid4().hex}"
        ratings.write.parquet(f"{new}/ratings")
        batches.write.parquet(f"{new}/batches")
        self.spark.createDataFrame([(version + 1, new)], _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    @staticmethod
    def _changes(rating_lines: DataFrame, stored: DataFrame | None) -> DataFrame:
        """batch_id, n_inserted, n_updated, n_kept: the pairs each batch adds, replaces and leaves as they are."""
        batches = rating_lines.groupBy("batch_id").agg(F.min("received_at").alias("arrived"))
        line = F.struct(F.col("sent_at"), "received_at", "batch_id", "line_no")
        best = (valid_ratings(rating_lines).groupBy("user_id", "item_id", "batch_id").agg(F.max(line).alias("best"))
                .join(batches, "batch_id"))
        if stored:
            old = stored.withColumnRenamed("rated_at", "sent_at").select(
                "user_id", "item_id", line.alias("best"), F.lit(None).cast("bigint").alias("batch_id"),
                F.lit(None).cast("timestamp_ntz").alias("arrived"))
            best = best.unionByName(old)
        # What is in the table already has no arrival here and so comes first.
        earlier = (Window.partitionBy("user_id", "item_id").orderBy("arrived", "batch_id")
                   .rowsBetween(Window.unboundedPreceding, -1))
        pairs = best.withColumn("before", F.max("best").over(earlier)).where(F.col("arrived").isNotNull())
        new, wins = F.col("before").isNull(), F.col("best") > F.col("before")
        counts = pairs.groupBy("batch_id").agg(F.count_if(new).alias("n_inserted"), F.count_if(~new & wins).alias("n_updated"),
                                               F.count_if(~new & ~wins).alias("n_kept"))
        return batches.select("batch_id").join(counts, "batch_id", "left").na.fill(0, ["n_inserted", "n_updated", "n_kept"])

    def _read(self, name: str) -> DataFrame:
        folder = self._latest()[1]
        if folder is None:
            raise ValueError(f"nothing has been merged into {self.root}")
        return self.spark.read.parquet(f"{folder}/{name}")

    def read(self) -> DataFrame:
        """user_id, item_id, rating, rated_at, n_ratings after the last complete merge."""
        return self._read("ratings").select("user_id", "item_id", "rating", "rated_at", "n_ratings")

    def merged_batches(self) -> DataFrame:
        """batch_id, n_inserted, n_updated, n_kept of every merged batch."""
        return self._read("batches").select("batch_id", "n_inserted", "n_updated", "n_kept")
