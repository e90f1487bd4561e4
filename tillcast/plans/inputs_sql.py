"""DuckDB SQL fragments shared by the reference queries of several jobs.

Each ``*_sql`` module reimplements the jobs of the matching PySpark module with their default options, favoring simple
SQL over scalability. The tests compare the two implementations.
"""

COVARIATES = ("promo", "school_holiday", "state_holiday_flag", "promo2_active")
DAY_COLUMNS = "store, day_of_week, date, sales, customers, open, promo, state_holiday, school_holiday"
STATE_HOLIDAY_FLAG = "(coalesce(state_holiday, '0') <> '0')::INT"
PROMO2_ACTIVE = "coalesce(promo2 = 1 AND list_contains(split(promo_interval, ','), strftime(date, '%b')), false)::INT"

ERROR_MEASURES = """
    avg(abs(actual - forecast)) AS mae,
    sqrt(avg(pow(actual - forecast, 2))) AS rmse,
    100 * avg(abs((actual - forecast) / nullif(actual, 0))) AS mape,
    100 * sqrt(avg(pow((actual - forecast) / nullif(actual, 0), 2))) AS rmspe"""

FLAGGED_DAYS = f"""
flagged AS (
    SELECT store_days.*, {STATE_HOLIDAY_FLAG} AS state_holiday_flag, {PROMO2_ACTIVE} AS promo2_active
    FROM store_days LEFT JOIN stores USING (store)
)"""

NETWORK_SHARES = """
    coalesce(avg(promo) FILTER (open = 1), 0) AS promo, coalesce(avg(school_holiday), 0) AS school_holiday,
    avg(state_holiday_flag) AS state_holiday_flag, avg(promo2_active) AS promo2_active"""

LATEST_REPORTS_CTE = """
newest AS (
    SELECT * FROM day_reports WHERE store IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store, date ORDER BY sent_at DESC, report_id DESC) = 1
)"""


def filled_series_ctes(
    columns: tuple[str, ...] = ("sales",), labels: str = "store"
) -> str:
    """Return CTEs that linearly interpolate ``known`` over a full daily calendar.

    The final CTE, ``series``, also includes ``day_no``, ``n`` and ``last_date``.
    """
    neighbor_exprs = ", ".join(
        f"""last_value({name} IGNORE NULLS) OVER {window} AS {name}_{window},
        last_value(if({name} IS NULL, NULL, date) IGNORE NULLS) OVER {window} AS {name}_{window}_on"""
        for name in columns
        for window in ("earlier", "later")
    )
    interpolated_exprs = ", ".join(
        f"""{name}_earlier + coalesce(({name}_later - {name}_earlier) * (date - {name}_earlier_on)
        / nullif({name}_later_on - {name}_earlier_on, 0), 0) AS {name}"""
        for name in columns
    )
    return f"""
calendar AS (
    SELECT series_id, {labels}, min(known.date) AS first_date, max(known.date) AS last_date,
        unnest(generate_series(min(known.date), max(known.date), INTERVAL 1 DAY))::DATE AS date
    FROM known GROUP BY series_id, {labels}
),
neighbours AS (
    SELECT calendar.*, known.date IS NULL AS is_imputed, {neighbor_exprs}
    FROM calendar LEFT JOIN known USING (series_id, date)
    WINDOW earlier AS (PARTITION BY series_id ORDER BY date), later AS (PARTITION BY series_id ORDER BY date DESC)
),
series AS MATERIALIZED (
    SELECT series_id, {labels}, date, {interpolated_exprs}, is_imputed, last_date,
        (date - first_date + 1)::INT AS day_no, (last_date - first_date + 1)::INT AS n
    FROM neighbours
)"""


def seasonal_naive_day_sql(n_train: str, step: str) -> str:
    """Return an expression for the ``day_no`` whose sales are the seasonal naive forecast at ``step``."""
    same_weekday = f"({n_train}) - 6 + (({step}) - 1) % 7"
    return f"if({same_weekday} >= 1, {same_weekday}, {n_train})"


def horizon_steps_sql(horizon: int) -> str:
    """Return a select expression that explodes each row into ``step`` values 1 to ``horizon``."""
    return f"unnest(generate_series(1, {horizon}))::INT AS step"


SALES_SERIES = f"""
known AS (
    SELECT 'store_' || store AS series_id, store, date, avg(sales) AS sales
    FROM store_days WHERE open = 1 AND sales IS NOT NULL GROUP BY store, date
    UNION ALL
    SELECT 'network', NULL, date, sum(sales)::DOUBLE FROM store_days WHERE open = 1 AND sales IS NOT NULL GROUP BY date
), {filled_series_ctes()}"""

COVARIATE_SERIES = f"""{FLAGGED_DAYS},
known AS (
    SELECT 'store_' || store AS series_id, store, date, avg(sales) AS sales,
        {", ".join(f"avg({name}) AS {name}" for name in COVARIATES)}
    FROM flagged WHERE open = 1 AND sales IS NOT NULL GROUP BY store, date
    UNION ALL
    SELECT 'network', NULL, date, (sum(sales) FILTER (open = 1))::DOUBLE, {NETWORK_SHARES}
    FROM flagged GROUP BY date HAVING count(sales) FILTER (open = 1) > 0
), {filled_series_ctes(("sales", *COVARIATES))}"""

BASELINE_HOLDOUT = f"""
holdout AS (
    SELECT test.*, test.day_no - (test.n - 28) AS step, test.sales AS actual, train.sales AS forecast
    FROM series AS test JOIN series AS train ON train.series_id = test.series_id
        AND train.day_no = {seasonal_naive_day_sql("test.n - 28", "test.day_no - test.n + 28")}
    WHERE test.n > 28 AND test.day_no > test.n - 28
)"""
