"""Readers for the input tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.schemas import SCHEMAS, Schema, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(table_path(data_dir, name))


def read_validated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, raising ``ValueError`` if a declared column is missing or has the wrong type."""
    df = spark.read.parquet(table_path(data_dir, name))
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in SCHEMAS[name].items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise ValueError(f"{name}: " + "; ".join(mismatches))
    return df.select(*SCHEMAS[name])


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")
