"""DuckDB SQL reference queries for the baseline backtests."""

from tillcast.plans.inputs_sql import (
    BASELINE_HOLDOUT,
    ERROR_MEASURES,
    SALES_SERIES,
    filled_series_ctes,
    seasonal_naive_day_sql,
)
from tillcast.plans.series_sql import FOLD_DAYS

BASELINE_SCORES = f"""
WITH {SALES_SERIES}, {BASELINE_HOLDOUT}, scores AS (SELECT series_id, {ERROR_MEASURES} FROM holdout GROUP BY series_id)
SELECT series_id, 'seasonal_naive' AS model, greatest(n - 28, 0) AS n_train, mae, rmse, mape, rmspe,
    if(n > 28, NULL, 'too short: needs 1 or more training days') AS error
FROM series LEFT JOIN scores USING (series_id) WHERE day_no = 1
"""

LEAK_FREE_SCORES = f"""
WITH observed AS (
    SELECT store AS series_id, store, date, avg(sales) AS sales,
        date > max(date) OVER (PARTITION BY store) - 28 AS is_test
    FROM store_days WHERE open = 1 AND sales IS NOT NULL GROUP BY store, date
),
known AS (SELECT * FROM observed WHERE NOT is_test), {filled_series_ctes()},
tests AS (
    SELECT store, last_date AS train_end, observed.sales AS actual,
        {seasonal_naive_day_sql("n", "observed.date - last_date")} AS day_no
    FROM observed JOIN series USING (store) WHERE is_test AND series.day_no = 1
)
SELECT store, train_end, count(*)::INT AS n_days, {ERROR_MEASURES}
FROM tests JOIN (SELECT store, day_no, sales AS forecast FROM series) USING (store, day_no) GROUP BY store, train_end
"""

SEGMENT_SCORES = f"""
WITH known AS (
    SELECT [store_type, assortment] AS series_id, store_type, assortment, date, sum(sales)::DOUBLE AS sales
    FROM store_days JOIN stores USING (store)
    WHERE open = 1 AND sales IS NOT NULL AND store_type IS NOT NULL AND assortment IS NOT NULL
    GROUP BY store_type, assortment, date
), {filled_series_ctes(labels="store_type, assortment")}, {BASELINE_HOLDOUT}
SELECT store_type, assortment, {ERROR_MEASURES} FROM holdout GROUP BY store_type, assortment
"""

SCORES_BY_STEP = f"""
WITH {SALES_SERIES}, {BASELINE_HOLDOUT}
SELECT step, count(*) AS n_stores, {ERROR_MEASURES} FROM holdout WHERE store IS NOT NULL GROUP BY step
"""

BASELINE_OVERLAY = f"""
WITH {SALES_SERIES}, {BASELINE_HOLDOUT}
SELECT series_id, 'train' AS trace, date, sales AS value FROM series WHERE day_no > n - 28 - 90 AND day_no <= n - 28
UNION ALL SELECT series_id, 'actual', date, actual FROM holdout
UNION ALL SELECT series_id, 'seasonal_naive', date, forecast FROM holdout
"""

FOLD_SCORES = f"""
WITH {SALES_SERIES}, {FOLD_DAYS},
pairs AS (
    SELECT folds.*, folds.sales AS actual, series.sales AS forecast
    FROM folds JOIN series
        ON series.series_id = folds.series_id AND series.day_no = {seasonal_naive_day_sql("n_train", "folds.day_no - n_train")}
    WHERE folds.day_no > n_train
)
SELECT series_id, fold, 'seasonal_naive' AS model, n_train, min(date) AS test_start, {ERROR_MEASURES},
    NULL::VARCHAR AS error
FROM pairs GROUP BY series_id, fold, n_train
"""
