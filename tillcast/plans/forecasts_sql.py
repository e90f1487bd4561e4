"""DuckDB SQL reference queries for the forecasts that require no parameter estimation."""

from tillcast.plans.inputs_sql import (
    SALES_SERIES,
    seasonal_naive_day_sql,
    horizon_steps_sql,
)

SEASONAL_NAIVE_FORECAST = f"""
WITH {SALES_SERIES}, ahead AS (SELECT series_id, n, last_date, {horizon_steps_sql(28)} FROM series WHERE day_no = 1)
SELECT ahead.series_id, ahead.last_date + step AS date, step, sales AS forecast
FROM ahead JOIN series ON series.series_id = ahead.series_id AND day_no = {seasonal_naive_day_sql("ahead.n", "step")}
"""

# The Holt-Winters state is a single list: level, trend, then the seasonal components, starting with the next day's.
SMOOTHED_FORECAST = f"""
WITH {SALES_SERIES},
histories AS (SELECT series_id, last_date, list(sales ORDER BY date) AS y FROM series WHERE n >= 14 GROUP BY 1, 2),
openings AS (SELECT *, list_avg(y[1:7]) AS level, (list_avg(y[8:14]) - list_avg(y[1:7])) / 7 AS trend FROM histories),
smoothed AS MATERIALIZED (
    SELECT series_id, last_date, list_reduce(
        [[level, trend] || [v - level FOR v IN y[1:7]]] || [[v] FOR v IN y],
        lambda s, today: [s[1] + s[2] + 0.2 * (today[1] - s[1] - s[2] - s[3]),
            s[2] + 0.2 * 0.01 * (today[1] - s[1] - s[2] - s[3])]
            || s[4:9] || [s[3] + 0.1 * (today[1] - s[1] - s[2] - s[3])]
    ) AS state
    FROM openings
)
SELECT series_id, last_date + step AS date, step,
    greatest(0, state[1] + step * state[2] + state[3 + (step - 1) % 7]) AS forecast
FROM (SELECT *, {horizon_steps_sql(28)} FROM smoothed)
"""

# The lists hold the last eight values (y), differences (w) and residuals (e), most recent first.
SEASONAL_ARIMA_FORECAST = f"""
WITH RECURSIVE {SALES_SERIES},
walk (series_id, n, last_date, day_no, y, w, e) AS (
    SELECT series_id, n, last_date, 8, list(sales ORDER BY date DESC), list(0::DOUBLE), list(0::DOUBLE)
    FROM series WHERE n >= 28 AND day_no <= 8 GROUP BY series_id, n, last_date
    UNION ALL
    SELECT series_id, n, last_date, day_no + 1, [coalesce(sales, carried + expected)] || y[1:7],
        [coalesce(sales - carried, expected)] || w[1:7], [coalesce(sales - carried - expected, 0)] || e[1:7]
    FROM (
        SELECT walk.*, sales, y[1] + y[7] - y[8] AS carried,
            0.2 * w[1] + 0.1 * w[7] - 0.2 * 0.1 * w[8] - 0.8 * e[1] - 0.9 * e[7] + 0.8 * 0.9 * e[8] AS expected
        FROM walk LEFT JOIN series ON series.series_id = walk.series_id AND series.day_no = walk.day_no + 1
        WHERE walk.day_no < walk.n + 28
    )
)
SELECT series_id, last_date + (day_no - n) AS date, day_no - n AS step, greatest(0, y[1]) AS forecast
FROM walk WHERE day_no > n
"""

RECENT_MEAN_FORECAST = f"""
WITH {SALES_SERIES},
means AS (SELECT series_id, n, last_date, avg(sales) AS mean FROM series WHERE day_no > n - 28 GROUP BY 1, 2, 3)
SELECT series_id, last_date + step AS date, 'recent_mean' AS model, step, if(n < 28, NULL, mean) AS forecast,
    n < 28 AS failed, if(n < 28, 'needs 28 days of history but has ' || n, NULL) AS error
FROM (SELECT *, {horizon_steps_sql(28)} FROM means)
"""
