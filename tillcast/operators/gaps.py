"""Expand series to a daily grid and interpolate the missing days.

The input has at most one row per key and date, so the size of a window partition is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_add, datediff, lead, lit


def date_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by the series keys and ordered by ascending date."""
    return Window.partitionBy(*keys).orderBy("date")


def expand_to_daily_grid(known: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forward-fill each row for every day until the next row in its series, avoiding a join to a calendar table.

    Adds ``gap``, the number of days to the next row, and ``offset``, which is 0 on the row's original date.
    """
    gap = coalesce(
        datediff(lead("date").over(date_ordered_window(keys)), "date"), lit(1)
    )
    exploded_df = known.withColumn("gap", gap).selectExpr(
        "*", "explode(sequence(0, gap - 1)) AS offset"
    )
    return exploded_df.withColumn("date", date_add("date", "offset"))


def fill_gaps(
    known: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    complete: Sequence[str] = (),
) -> DataFrame:
    """Return one row per day from each series' first date to its last; ``is_imputed`` flags the added rows.

    Each of ``columns`` is linearly interpolated by date between its own nearest non-null values. It stays null before
    its first value and is forward-filled after its last. Columns in ``complete`` must have no nulls in the input and
    use a fast path. All other columns are copied from the preceding row.
    """
    window = date_ordered_window(keys)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    neighbour_columns, fill_exprs = {}, {}
    for name in columns:
        prev_value, next_value, prev_date, next_date = (
            f"{name}_{suffix}" for suffix in ("before", "after", "since", "until")
        )
        if name in complete:
            neighbour_columns[next_value] = lead(name).over(window)
            fill_exprs[name] = _linear_interpolation_sql(
                name, next_value, "offset", "gap"
            )
            continue
        # lead needs a single pass, whereas an unbounded following frame would be rescanned for every row.
        for expr, prev_col, next_col in (
            (name, prev_value, next_value),
            (f"IF({name} IS NULL, NULL, date)", prev_date, next_date),
        ):
            neighbour_columns[prev_col] = F.expr(f"last({expr}) IGNORE NULLS").over(
                running_window
            )
            neighbour_columns[next_col] = F.expr(f"lead({expr}) IGNORE NULLS").over(
                window
            )
        fill_exprs[name] = _linear_interpolation_sql(
            prev_value,
            next_value,
            f"datediff(date, {prev_date})",
            f"datediff({next_date}, {prev_date})",
        )
    select_exprs = (
        f"{fill_exprs[name]} AS {name}" if name in fill_exprs else name
        for name in known.columns
    )
    return expand_to_daily_grid(known.withColumns(neighbour_columns), keys).selectExpr(
        *select_exprs, "offset > 0 AS is_imputed"
    )


def _linear_interpolation_sql(start: str, end: str, elapsed: str, span: str) -> str:
    return (
        f"coalesce({start} + ({end} - double({start})) * {elapsed} / {span}, {start})"
    )
