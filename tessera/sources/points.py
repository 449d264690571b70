"""Point files: one line of space-separated coordinates per point.

A line counts once per (dataset_id, line_no), from its earliest-loaded row
(ties: least line, nulls last).  It is valid when it splits on single
spaces into exactly the dataset's declared number of fields, each a finite
decimal: optional sign, digits with an optional fraction or a bare
fraction, and an optional exponent.  Invalid lines are flagged, never
fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.vectors import vec_text
from tessera.sources.corpus import first_rows

NUMBER = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def current_point_lines(raw: DataFrame) -> DataFrame:
    """dataset_id, line_no, line: the earliest-loaded row of each key."""
    return first_rows(raw, ["dataset_id", "line_no"],
                      [F.col("loaded_at"), F.col("line").isNull(), F.col("line")], ["line"])


def parse_points(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """dataset_id, line_no, line, dims, k_hint, valid, vec (null when invalid).

    ``datasets`` is the small per-file catalog; the join is left to the
    planner, which broadcasts it only while its measured size is below
    the broadcast threshold.
    """
    cat = datasets.select("dataset_id", "dims", "k_hint")
    joined = lines.join(cat, "dataset_id", "left")
    fields = F.split(F.col("line"), " ", -1)
    values = F.transform(fields, lambda x: x.try_cast("double"))
    finite = F.forall(values, lambda v: v.isNotNull() & (F.abs(v) < F.lit(float("inf"))))
    valid = F.coalesce(
        (F.size(fields) == F.col("dims")) & F.forall(fields, lambda x: x.rlike(NUMBER)) & finite,
        F.lit(False))
    return (joined.withColumn("valid", valid)
                  .withColumn("vec", F.when(valid, values)))


def valid_points(raw: DataFrame, datasets: DataFrame) -> DataFrame:
    """dataset_id, line_no, dims, k_hint, vec for the valid points."""
    parsed = parse_points(current_point_lines(raw), datasets)
    return parsed.where("valid").select("dataset_id", "line_no", "dims", "k_hint", "vec")


def point_text(points: DataFrame) -> DataFrame:
    """dataset_id, line_no, text: coordinates as round-trip decimals joined by single spaces."""
    return points.select("dataset_id", "line_no", vec_text(F.col("vec")).alias("text"))


def write_point_files(points: DataFrame, out_dir: str) -> None:
    """One text folder per dataset (``dataset_id=<id>``), one line per point in line order.

    Range partitioning on (dataset_id, line_no) puts consecutive line
    numbers in the same or the next part file, so reading a folder's
    files in name order gives the lines in order; a large dataset is
    spread over several files rather than one task.
    """
    text = point_text(points)
    (text.repartitionByRange("dataset_id", "line_no")
         .sortWithinPartitions("dataset_id", "line_no")
         .select("dataset_id", "text")
         .write.partitionBy("dataset_id").text(out_dir))


def read_point_files(spark, folder: str) -> DataFrame:
    """dataset_id, vec from folders written by ``write_point_files``."""
    df = spark.read.text(folder)
    vec = F.transform(F.split(F.col("value"), " ", -1), lambda x: x.cast("double"))
    return df.select(F.col("dataset_id").cast("bigint"), vec.alias("vec"))
