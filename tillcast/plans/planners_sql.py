"""DuckDB SQL reference implementations of the planner forecast jobs."""

from tillcast.plans.inputs_sql import BASELINE_HOLDOUT, ERROR_MEASURES, SALES_SERIES

PLANNER_FORECASTS_CTE = """
handed_in AS (
    SELECT DISTINCT store, model, date, if(isnan(forecast), NULL, forecast) AS forecast FROM planner_forecasts
)"""

ALIGNED_FORECASTS = f"""
WITH {SALES_SERIES}, {PLANNER_FORECASTS_CTE}
SELECT store, model, date, sales AS actual, forecast, is_imputed FROM handed_in JOIN series USING (store, date)
"""

PLANNER_LEADERBOARD = f"""
WITH pairs AS (
    SELECT store, model, actual, if(bool_or(forecast IS NULL) OVER source, NULL, forecast) AS forecast
    FROM ({ALIGNED_FORECASTS}) WINDOW source AS (PARTITION BY store, model)
),
scores AS (SELECT store, model, count(*)::INT AS n_days, {ERROR_MEASURES} FROM pairs GROUP BY store, model)
SELECT *, row_number() OVER (PARTITION BY store ORDER BY round(rmspe, 6) NULLS LAST, model)::INT AS rank FROM scores
"""

SKILL_AGAINST_BASELINE = f"""
WITH {SALES_SERIES}, {BASELINE_HOLDOUT}, {PLANNER_FORECASTS_CTE},
scores AS (
    SELECT store, model, 100 * sqrt(avg(pow((actual - handed_in.forecast) / actual, 2))) AS own,
        100 * sqrt(avg(pow((actual - holdout.forecast) / actual, 2))) AS baseline
    FROM handed_in JOIN holdout USING (store, date)
    WHERE handed_in.forecast IS NOT NULL AND actual <> 0 GROUP BY store, model
)
SELECT model, count(*) AS n_stores, count(*) FILTER (own / baseline < 1) AS n_better,
    median(own / baseline) AS median_ratio
FROM scores WHERE baseline >= 1e-9 GROUP BY model
"""

FORECAST_BAND = f"""
WITH {PLANNER_FORECASTS_CTE}, floored AS (SELECT * REPLACE (if(forecast < 0, 0, forecast) AS forecast) FROM handed_in)
SELECT *, forecast * 0.9 AS lower, forecast * 1.1 AS upper, round_even(forecast, 0) AS rounded FROM floored
"""
