"""Helpers for building small test inputs and comparing results."""

import datetime as dt
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.histories import pack
from tillcast.plans.inputs_sql import SALES_SERIES
from tillcast.schemas import SCHEMAS

MONDAY = dt.date(2021, 1, 4)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def on(offset: int) -> dt.date:
    """Return the date ``offset`` days after ``MONDAY``."""
    return MONDAY + dt.timedelta(int(offset))


def day(
    store: int | None,
    date_or_offset: int | dt.date | None,
    sales: int | None = 100,
    **overrides,
) -> dict:
    """Build a store-day row with trading-day defaults, given a date or an offset in days from ``MONDAY``."""
    date = (
        date_or_offset
        if date_or_offset is None or isinstance(date_or_offset, dt.date)
        else on(date_or_offset)
    )
    defaults = {
        "day_of_week": date and date.isoweekday(),
        "customers": 10,
        "open": 1,
        "promo": 0,
    }
    return (
        {
            "store": store,
            "date": date,
            "sales": sales,
            "state_holiday": "0",
            "school_holiday": 0,
        }
        | defaults
        | overrides
    )


def days(store: int, sales: Iterable[int | None], start: int = 0) -> list[dict]:
    """Build store-day rows for consecutive trading days."""
    return [day(store, offset, value) for offset, value in enumerate(sales, start)]


def make_report(report_id: int, hour: int, store_day: dict) -> dict:
    sent_at = dt.datetime(2021, 6, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)
    return {"report_id": report_id, "sent_at": sent_at, **store_day}


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: ARROW_TYPES[dtype]
                for column, dtype in SCHEMAS[table_name].items()
            }
        ),
    )


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write the given tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_df(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_series_df(
    spark: SparkSession,
    sales: Mapping[int, Sequence[float]],
    **covariates: Sequence[float],
) -> DataFrame:
    """Build one regular daily series per store, all starting on ``MONDAY`` and sharing the same covariates."""
    store_pdfs = (
        pd.DataFrame(
            {
                "store": store,
                "date": map(on, range(len(values))),
                "sales": np.asarray(values, float),
            }
        ).assign(
            **{
                name: np.asarray(column, float)[: len(values)]
                for name, column in covariates.items()
            }
        )
        for store, values in sales.items()
    )
    return spark.createDataFrame(
        pa.Table.from_pandas(pd.concat(store_pdfs), preserve_index=False)
    )


def make_histories_df(
    spark: SparkSession,
    sales: Mapping[int, Sequence[float]],
    **covariates: Sequence[float],
) -> DataFrame:
    return pack(make_series_df(spark, sales, **covariates), ["sales", *covariates])


def collect_column(df: DataFrame, column: str, order_by: str = "date") -> list:
    return [row[column] for row in df.orderBy(order_by).collect()]


def collect_by_store(df: DataFrame) -> dict:
    return {row.store: row for row in df.collect()}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def sales_by_series(data_dir: str) -> dict[str, np.ndarray]:
    """Return the regular sales series keyed by series ID, computed in DuckDB independently of Spark."""
    sql = f"WITH {SALES_SERIES} SELECT series_id, list(sales ORDER BY date) AS sales FROM series GROUP BY series_id"
    return {
        row["series_id"]: np.array(row["sales"])
        for row in run_sql(data_dir, sql).to_pylist()
    }


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, rtol: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing a small floating-point tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=rtol, atol=1e-6, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
