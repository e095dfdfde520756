"""Parquet streaming sources, and helpers that replay stored tables to backfill a streaming job."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.schemas import SOURCE_SCHEMAS
from tillhouse.session import new_scratch_path
from tillhouse.sources import files
from tillhouse.sources.raw import SourceTables


def read_parquet_stream(
    spark: SparkSession, name: str, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the declared schema of table ``name``."""
    return (
        spark.readStream.schema(SOURCE_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_as_stream(
    tables: SourceTables, name: str, num_batches: int = 3
) -> DataFrame:
    """Replay all rows of a stored table, unchanged, as a stream of about ``num_batches`` micro-batches.

    A file cannot be split across batches. A directory with enough Parquet files, partitioned or not, is streamed
    in place; any other table is first split into Parquet files in a scratch directory.
    """
    spark = tables.spark
    folder = tables.parquet_path(name)
    df = tables[name]
    if not files.exists(spark, folder) or len(df.inputFiles()) < num_batches:
        folder = new_scratch_path(spark, "replay")
        rows_per_file = math.ceil(
            df.count() / (num_batches * spark.sparkContext.defaultParallelism)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        df = spark.read.schema(df.schema).parquet(folder)
    return read_parquet_stream(
        spark, name, folder, math.ceil(len(df.inputFiles()) / num_batches)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
