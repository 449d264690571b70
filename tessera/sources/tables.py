"""Declared schemas and readers for the raw input tables.

Reading with a declared schema keeps jobs independent of file footers
and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import table_path

SCHEMAS = {
    "books": "book_id BIGINT, title STRING, lang STRING, file_name STRING, "
             "added_at TIMESTAMP_NTZ",
    "text_lines": "book_id BIGINT, line_no BIGINT, line STRING, ingested_at TIMESTAMP_NTZ",
    "passages": "passage_id BIGINT, book_id BIGINT, text STRING, created_at TIMESTAMP_NTZ",
    "text_pairs": "pair_id BIGINT, text_a STRING, text_b STRING, submitted_at TIMESTAMP_NTZ",
    "datasets": "dataset_id BIGINT, name STRING, dims INT, k_hint INT, created_at TIMESTAMP_NTZ",
    "point_lines": "dataset_id BIGINT, line_no BIGINT, line STRING, loaded_at TIMESTAMP_NTZ",
    "rated_items": "item_id BIGINT, title STRING, category STRING, listed_at TIMESTAMP_NTZ",
    "rating_lines": "batch_id BIGINT, line_no INT, line STRING, sent_at TIMESTAMP_NTZ, "
                    "received_at TIMESTAMP_NTZ",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of ``tables_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def write_parsed(parsed: DataFrame, out_dir: str) -> DataFrame:
    """Write parsed lines by their boolean ``valid`` and read them back.

    The folder ``valid=true`` is the table, ``valid=false`` the quarantine.
    """
    parsed.write.partitionBy("valid").parquet(out_dir)
    return parsed.sparkSession.read.schema(parsed.schema).parquet(out_dir)
