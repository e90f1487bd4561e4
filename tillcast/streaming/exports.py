"""Streaming ingestion of raw sales exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillcast.operators.network import sum_or_zero
from tillcast.schemas import STORE_DAY_SCHEMA
from tillcast.session import run_concurrently
from tillcast.sources.csv_files import (
    LINE_LOCATION_SCHEMA,
    REJECTED_LINE_SCHEMA,
    SALES_CSV,
    get_accepted_lines,
    parse_lines,
    get_rejected_lines,
)
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.saved_tables import BatchTable
from tillcast.streaming.runner import run_available_now, read_stream


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each sales export exactly once and return a summary row per file, including empty files.

    Appends to ``ingested_lines``, ``rejected_lines`` and ``ingested_files``.
    """
    folder = OutputFolder(spark, output_dir)
    accepted = BatchTable(
        folder, "ingested_lines", {**LINE_LOCATION_SCHEMA, **STORE_DAY_SCHEMA}
    )
    rejected = BatchTable(folder, "rejected_lines", REJECTED_LINE_SCHEMA)
    file_log = BatchTable(
        folder, "ingested_files", {"file_id": "bigint", "file_name": "string"}
    )

    def process_batch(files: DataFrame, batch_id: int) -> None:
        lines = parse_lines(files, SALES_CSV).persist()
        try:
            writes = (
                (accepted, get_accepted_lines(lines)),
                (rejected, get_rejected_lines(lines)),
                (file_log, files),
            )
            run_concurrently(
                spark, (partial(table.append, df, batch_id) for table, df in writes)
            )
        finally:
            lines.unpersist()

    run_available_now(
        read_stream(spark, data_dir, "day_files", files_per_batch),
        folder,
        "csv_ingest",
        process_batch,
    )
    combined = accepted.read().select("file_id", "date", "sales")
    for other_df in (
        rejected.read().select("file_id", "reason"),
        file_log.read().select("file_id"),
    ):
        combined = combined.unionByName(other_df, allowMissingColumns=True)
    return combined.groupBy("file_id").agg(
        count("date").alias("n_accepted"),
        count("reason").alias("n_rejected"),
        sum_or_zero("sales"),
        F.min("date").alias("date_min"),
        F.max("date").alias("date_max"),
    )
