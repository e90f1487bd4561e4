"""Apply NumPy functions to packed series through pandas UDFs, isolating failures per series."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from tillcast.schemas import Schema, to_ddl

BlockFunction = Callable[[Sequence[tuple]], list[dict]]

# Maximum cells (series x days) per function call. This bounds task memory regardless of the Arrow batch size.
MAX_BLOCK_CELLS = 200_000


def map_series(
    func: Callable[..., dict],
    fields: Schema,
    inputs: Sequence[Column],
    min_days: int = 1,
) -> Column:
    """Call ``func(*inputs)`` per row and return a struct of its ``fields``, plus an ``error`` that is set if it raises.

    The first input is the array of daily values. For rows with fewer than ``min_days`` values, all fields are null.
    """
    return map_blocks(
        lambda rows: [_call_safely(func, row) for row in rows], fields, inputs, min_days
    )


def map_blocks(
    func: BlockFunction, fields: Schema, inputs: Sequence[Column], min_days: int = 1
) -> Column:
    """Like :func:`map_series`, but for a function that takes a block of rows, such as a vectorized recursion."""
    field_names = [*fields, "error"]

    def process_block(block: Sequence[tuple]) -> list[dict]:
        try:
            return func(block)
        except Exception:
            return [_call_safely(lambda *row: func([row])[0], row) for row in block]

    def process_batch(*columns: pd.Series) -> pd.DataFrame:
        rows = list(zip(*columns))
        results: list[dict] = [{}] * len(rows)
        with np.errstate(all="ignore"):
            for indices in _bucket_by_length([len(row[0]) for row in rows], min_days):
                for index, result in zip(
                    indices, process_block([rows[index] for index in indices])
                ):
                    results[index] = result
        return pd.DataFrame(
            {
                name: pd.Series([result.get(name) for result in results], dtype=object)
                for name in field_names
            }
        )

    # The UDF is deterministic, but marking it nondeterministic stops Spark re-evaluating it for a filter on its result.
    return pandas_udf(
        process_batch, to_ddl({**fields, "error": "string"})
    ).asNondeterministic()(*inputs)


def format_error(exc: Exception) -> str:
    """Format an exception as a single line for an ``error`` column."""
    return str(exc).strip().partition("\n")[0] or type(exc).__name__


def _call_safely(func: Callable[..., dict], row: tuple) -> dict:
    try:
        return func(*row)
    except Exception as exc:
        return {"error": format_error(exc)}


def _bucket_by_length(lengths: Sequence[int], min_days: int) -> Iterator[list[int]]:
    """Yield row indices grouped by similar series length, to minimise padding within a block."""
    remaining = sorted(
        (index for index, length in enumerate(lengths) if length >= min_days),
        key=lambda index: -lengths[index],
    )
    while remaining:
        block_size = max(1, MAX_BLOCK_CELLS // max(1, lengths[remaining[0]]))
        yield remaining[:block_size]
        remaining = remaining[block_size:]
