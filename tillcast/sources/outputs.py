"""Read and write tables in a job's output directory."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillcast.session import run_concurrently
from tillcast.sources.storage import Location, get_shared_dir

# Use standard CSV quoting and preserve whitespace so that free text round-trips unchanged.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class OutputFolder:
    """Named output tables under a root directory. Writes overwrite the table, so reruns never duplicate rows.

    ``root`` defaults to a new subdirectory of the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or f"{get_shared_dir(spark)}/output-{uuid4().hex}"

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the named table has a ``_SUCCESS`` marker, indicating a completed write."""
        return Location(self.spark, f"{self.path(name)}/_SUCCESS").exists()

    def read(self, name: str) -> DataFrame:
        """Read a previously saved Parquet table."""
        return self.spark.read.parquet(self.path(name))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def save_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent Parquet tables concurrently and read them back."""
        saved = run_concurrently(
            self.spark, (partial(self.save, name, df) for name, df in tables.items())
        )
        return dict(zip(tables, saved))

    def export(self, name: str, df: DataFrame) -> DataFrame:
        """Write CSV files with a header and full precision, and read them back."""
        df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(self.path(name))
        # A random nullValue matches no real text, which keeps quoted empty strings distinct from empty (null) fields.
        reader = self.spark.read.schema(df.schema).options(
            **CSV_WRITE_OPTIONS, multiLine=True, nullValue=uuid4().hex
        )
        return reader.csv(self.path(name))
