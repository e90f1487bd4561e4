"""DuckDB SQL reference queries for the decomposition jobs."""

from tillcast.plans.inputs_sql import SALES_SERIES


def _trend_sql(period: int) -> str:
    """Build the query for the centered moving average trend.

    For an even period, the trend is the mean of two one-period moving averages offset by one day.
    """
    half, short_half = period // 2, (period - 1) // 2
    moving_averages = (
        f"avg(sales) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN {preceding} PRECEDING AND {following} FOLLOWING)"
        for preceding, following in ((half, short_half), (short_half, half))
    )
    return f"""
    SELECT series_id, date, sales, is_imputed, {period} AS period, (day_no - 1) % {period} AS phase,
        if(day_no > {half} AND day_no <= n - {half}, ({" + ".join(moving_averages)}) / 2, NULL) AS trend
    FROM series WHERE n >= {2 * period}"""


def _decomposition_ctes(*periods: int) -> str:
    return f"""{SALES_SERIES},
trends AS ({" UNION ALL ".join(map(_trend_sql, periods))}),
profiles AS (
    SELECT series_id, period, phase,
        avg(sales - trend) - avg(avg(sales - trend)) OVER (PARTITION BY series_id, period) AS seasonal
    FROM trends GROUP BY series_id, period, phase
),
parts AS (SELECT *, sales - trend - seasonal AS residual FROM trends JOIN profiles USING (series_id, period, phase))"""


WEEKLY_DECOMPOSITION = f"""
WITH {_decomposition_ctes(7)} SELECT series_id, date, sales AS observed, trend, seasonal, residual FROM parts
"""

SEASONAL_PROFILES = (
    f"WITH {_decomposition_ctes(14, 30, 90, 365)} SELECT * FROM profiles"
)

SEASONAL_STRENGTH = f"""
WITH {_decomposition_ctes(7, 14, 30, 90, 365)}
SELECT series_id, period,
    if(var_samp(sales - trend) >= 1e-6, greatest(0, 1 - var_samp(residual) / var_samp(sales - trend)), NULL) AS strength
FROM parts GROUP BY series_id, period
"""

RESIDUAL_OUTLIERS = f"""
WITH {_decomposition_ctes(7)}
SELECT series_id, date, sales AS observed, trend + seasonal AS expected, residual / spread AS score
FROM (SELECT *, stddev_samp(residual) OVER (PARTITION BY series_id) AS spread FROM parts)
WHERE NOT is_imputed AND spread >= 1e-6 AND abs(residual) > 3 * spread
"""
