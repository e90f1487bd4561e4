"""DuckDB SQL reference implementations of the series jobs."""

from tillcast.plans.inputs_sql import (
    COVARIATE_SERIES,
    COVARIATES,
    SALES_SERIES,
    filled_series_ctes,
    horizon_steps_sql,
)

_LAGS, _WIDTHS = (1, 7, 14, 28), (7, 14, 28)
_STATISTICS = {"mean": "avg", "std": "stddev_samp"}
_COVARIATES = ", ".join(COVARIATES)
_MEDIANS = ", ".join(f"median({name}) AS {name}" for name in COVARIATES)
_IN_ORDER = "PARTITION BY series_id ORDER BY date"

_LAG_FEATURES = ", ".join(
    [f"lag(sales, {lag}) OVER ({_IN_ORDER}) AS lag_{lag}" for lag in _LAGS]
    + [
        f"""if(day_no > {window}, {agg_func}(sales) OVER ({_IN_ORDER} ROWS BETWEEN {window} PRECEDING AND 1 PRECEDING),
        NULL) AS roll_{name}_{window}"""
        for window in _WIDTHS
        for name, agg_func in _STATISTICS.items()
    ]
)

NEXT_DAY_AGGREGATES = ", ".join(
    ["max(date) + 1 AS date"]
    + [
        f"coalesce(max(sales) FILTER (day_no = n + 1 - {lag}), max_by(sales, day_no)) AS lag_{lag}"
        for lag in _LAGS
    ]
    + [
        f"{agg_func}(sales) FILTER (day_no > n - {window}) AS roll_{name}_{window}"
        for window in _WIDTHS
        for name, agg_func in _STATISTICS.items()
    ]
)

STORE_SERIES = f"""
WITH {COVARIATE_SERIES} SELECT series_id, date, sales, {_COVARIATES}, is_imputed FROM series WHERE store IS NOT NULL
"""

NETWORK_SERIES = f"""
WITH {COVARIATE_SERIES} SELECT series_id, date, sales, {_COVARIATES}, is_imputed FROM series WHERE store IS NULL
"""

STORE_CALENDARS = f"""
WITH known AS (
    SELECT store AS series_id, store, date, avg(sales) FILTER (open = 1) AS sales,
        avg(customers) FILTER (open = 1) AS customers
    FROM store_days GROUP BY store, date
), {filled_series_ctes(("sales", "customers"))}
SELECT store, date, NOT is_imputed AS has_row, sales, customers FROM series
"""

SERIES_COVERAGE = f"""
WITH {SALES_SERIES}
SELECT series_id, min(date) AS first_date, max(date) AS last_date, (max(date) - min(date) + 1)::INT AS n_days,
    sum(gap)::INT AS n_imputed, max(gap)::INT AS longest_gap
FROM (SELECT *, coalesce(date - lag(date) OVER ({_IN_ORDER}) - 1, 0) AS gap FROM known) GROUP BY series_id
"""

ROLLING_STATS = f"""
WITH {SALES_SERIES}
SELECT series_id, date, sales, if(day_no >= 30, avg(sales) OVER recent, NULL) AS roll_mean,
    if(day_no >= 30, stddev_samp(sales) OVER recent, NULL) AS roll_std
FROM series WINDOW recent AS ({_IN_ORDER} ROWS 29 PRECEDING)
"""

SUPERVISED_FEATURES = (
    f"WITH {SALES_SERIES} SELECT series_id, date, sales, {_LAG_FEATURES} FROM series"
)

TRAINING_ROWS = f"""
WITH {COVARIATE_SERIES},
features AS (SELECT series_id, date, sales, {_LAG_FEATURES}, {_COVARIATES} FROM series WHERE day_no <= n - 28)
SELECT * FROM features WHERE COLUMNS(*) IS NOT NULL
"""

DIFFERENCES = f"""
WITH {SALES_SERIES},
changes AS (
    SELECT series_id, '1st diff' AS variant, date, sales - lag(sales) OVER ({_IN_ORDER}) AS value FROM series
    UNION ALL
    SELECT series_id, 'log + 1st diff', date, ln(sales) - lag(ln(sales)) OVER ({_IN_ORDER}) FROM series WHERE sales > 0
)
SELECT * FROM changes WHERE value IS NOT NULL
"""

NEXT_STEP_FEATURES = f"WITH {SALES_SERIES} SELECT series_id, {NEXT_DAY_AGGREGATES} FROM series GROUP BY series_id"

HOLDOUT_SPLIT = f"WITH {SALES_SERIES} SELECT series_id, date, day_no, sales, day_no > n - 28 AS is_test FROM series"

FOLD_DAYS = """
folds AS (
    SELECT *, n - 28 * (3 - fold) AS n_train FROM (SELECT *, unnest([0, 1, 2]) AS fold FROM series)
    WHERE n_train > 112 AND day_no <= n_train + 28
)"""

WALK_FORWARD_FOLDS = f"""
WITH {SALES_SERIES}, {FOLD_DAYS} SELECT series_id, fold, date, sales, day_no > n_train AS is_test FROM folds
"""

WEEKDAY_MEDIANS = f"""
WITH {COVARIATE_SERIES}
SELECT series_id, isodow(date)::INT AS day_of_week, {_MEDIANS} FROM series WHERE day_no <= n - 28 GROUP BY 1, 2
"""

FUTURE_COVARIATES = f"""
WITH {COVARIATE_SERIES},
typical AS (SELECT series_id, isodow(date) AS weekday, {_MEDIANS} FROM series GROUP BY 1, 2),
ahead AS (
    SELECT series_id, last_date + step AS date, step
    FROM (SELECT series_id, last_date, {horizon_steps_sql(60)} FROM series WHERE day_no = 1)
)
SELECT ahead.*, isodow(date)::INT AS day_of_week, month(date)::INT AS month, week(date)::INT AS week_of_year,
    day(date)::INT AS day, (isodow(date) >= 6)::INT AS is_weekend,
    {", ".join(f"coalesce({name}, 0) AS {name}" for name in COVARIATES)}
FROM ahead LEFT JOIN typical ON typical.series_id = ahead.series_id AND weekday = isodow(date)
"""

PLANNED_DAY_LAGS = f"""
WITH {SALES_SERIES}
SELECT plan_id, p.store, p.date, {", ".join(f"coalesce(s{lag}.sales, latest.sales) AS lag_{lag}" for lag in _LAGS)}
FROM planned_days AS p
LEFT JOIN (SELECT * FROM series WHERE day_no = n) AS latest ON latest.store = p.store
{" ".join(f"LEFT JOIN series AS s{lag} ON s{lag}.store = p.store AND s{lag}.date = p.date - {lag}" for lag in _LAGS)}
"""
