"""Helpers for building and inspecting small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "run",
    "turn",
    "count",
    "label",
    "score",
    "words",
    "rule",
    "window",
    "bucket",
    "variant",
    "cut",
    "marks",
    "high",
    "low",
    "root",
    "part",
    "pool",
    "content",
    "terms",
    "item_id",
    "n_shingles",
    "component_id",
    "n_tokens",
)


def table(
    spark: SparkSession, schema: dict[str, pa.DataType], rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in rows], pa.schema(schema)
        )
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions in the operators."""
    docs = table(spark, {"doc_id": pa.int64(), "text": pa.string()}, rows)
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words. Different seeds rarely produce any words in common."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def random_text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in ``data_dir`` as row tuples, without using Spark."""
    return list(
        zip(
            *pq.read_table(Path(data_dir) / f"{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_python_udf(df: DataFrame) -> bool:
    return any(
        node in get_physical_plan(df) for node in ("EvalPython", "InArrow", "InPandas")
    )
