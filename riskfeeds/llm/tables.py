"""Scans of the text tables, each with its declared schema."""

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(root, f"{name}.parquet"))


def written(df: DataFrame, folder: str) -> DataFrame:
    """Writes a table and reads it back, so that later steps neither recompute it nor
    depend on the executors that made it."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
