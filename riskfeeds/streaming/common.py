"""Stream sources, triggers and batch-keyed sinks shared by the streaming jobs."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


def source_glob(root: str, name: str) -> str:
    """Path pattern of a source table that is either one Parquet file or a folder of them."""
    return os.path.join(root, f"{name}.parquet*")


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under a folder or path pattern as a stream, files taken oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Waits for an available-now query and surfaces its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_folder(sink: str, batch_id: int) -> str:
    return os.path.join(sink, f"{BATCH_COLUMN}={batch_id}")


def write_batch_output(df: DataFrame, sink: str, batch_id: int) -> None:
    """Replaces the output folder of one micro-batch; a replay after a restart rewrites
    it with the same rows instead of adding a second copy."""
    df.write.mode("overwrite").parquet(batch_folder(sink, batch_id))


def earlier_batches(spark: SparkSession, sink: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Rows written by micro-batches before ``batch_id``; empty before the first."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        rows = spark.read.schema(full).parquet(sink)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], full)
    return rows.filter(rows[BATCH_COLUMN] < batch_id)
