"""Helpers for reading input tables as file streams and running streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillcast.schemas import SCHEMAS, to_ddl
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.storage import Location
from tillcast.sources.tables import table_path


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream with its declared schema."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[name]))
    path = table_path(data_dir, name)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, the file source skips files modified more than a week before the newest file.
    reader = reader.option("maxFileAge", "36500d")
    # The file source only accepts a directory or a glob, so use a glob for single-file tables.
    return reader.parquet(
        table_path(data_dir, f"{{{name}}}") if Location(spark, path).is_file() else path
    )


def run_available_now(
    stream: DataFrame,
    folder: OutputFolder,
    name: str,
    on_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process all input since the last run with ``on_batch``. An interrupted batch is replayed on restart."""
    writer = stream.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", folder.path(f"checkpoints/{name}")
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
