"""DuckDB SQL reference queries for the exploration jobs."""

from tillcast.plans.inputs_sql import DAY_COLUMNS, FLAGGED_DAYS, NETWORK_SHARES

PROFILE = """
SELECT count(*) AS "rows", count(DISTINCT store) AS stores, min(date)::VARCHAR AS date_min,
    max(date)::VARCHAR AS date_max, count(DISTINCT date) AS days,
    coalesce(sum(sales) FILTER (open = 1), 0)::DOUBLE AS total_sales,
    avg(sales) FILTER (open = 1) AS avg_daily_sales_per_store,
    avg(coalesce(promo = 1, false)::INT) FILTER (open = 1) AS promo_share
FROM store_days
"""

SALES_BY_DIMENSION = """
SELECT * FROM (
    SELECT unnest(['weekday', 'month', 'promo']) AS cut, sales,
        unnest([day_of_week::VARCHAR, month(date)::VARCHAR, CASE promo WHEN 0 THEN 'No Promo' WHEN 1 THEN 'Promo' END])
        AS label
    FROM store_days WHERE open = 1 AND sales IS NOT NULL
) WHERE label IS NOT NULL
"""

SALES_BOX = f"""
SELECT cut, label, count(*) AS n_rows, min(sales) AS min_sales, quantile_cont(sales, 0.25) AS q1,
    quantile_cont(sales, 0.5) AS median, quantile_cont(sales, 0.75) AS q3, max(sales) AS max_sales
FROM ({SALES_BY_DIMENSION}) GROUP BY cut, label
"""

STORE_LIST = "SELECT DISTINCT store FROM store_days ORDER BY store"

STORE_DAILY = f"""
SELECT {DAY_COLUMNS}, dense_rank() OVER (PARTITION BY store ORDER BY date)::INT AS day_no FROM store_days WHERE open = 1
"""

NETWORK_DAILY = """
SELECT date, coalesce(sum(sales), 0)::BIGINT AS sales, coalesce(sum(customers), 0)::BIGINT AS customers,
    count(DISTINCT store) AS stores_open
FROM store_days WHERE open = 1 GROUP BY date
"""

NETWORK_RESAMPLED = f"""
WITH daily AS ({NETWORK_DAILY}),
calendar AS (
    SELECT unnest(generate_series(min(daily.date), max(daily.date), INTERVAL 1 DAY))::DATE AS date FROM daily
),
periods AS (
    SELECT date, unnest(['W', 'M']) AS freq, unnest([date + (7 - isodow(date))::INT, last_day(date)]) AS period_end
    FROM calendar
)
SELECT freq, period_end, coalesce(sum(sales), 0)::BIGINT AS sales, coalesce(sum(customers), 0)::BIGINT AS customers,
    coalesce(sum(stores_open), 0)::BIGINT AS stores_open
FROM periods LEFT JOIN daily USING (date) GROUP BY freq, period_end
"""

NETWORK_ROLLING_STATS = f"""
SELECT date, sales, if(count(*) OVER recent = 30, avg(sales) OVER recent, NULL) AS roll_mean,
    if(count(*) OVER recent = 30, stddev_samp(sales) OVER recent, NULL) AS roll_std
FROM ({NETWORK_DAILY}) WINDOW recent AS (ORDER BY date ROWS 29 PRECEDING)
"""

COVARIATE_SHARES = f"""
WITH {FLAGGED_DAYS} SELECT date, {NETWORK_SHARES} FROM flagged GROUP BY date HAVING bool_or(open = 1)
"""

SEGMENT_MEANS = """
SELECT store_type, assortment, count(sales) AS n_rows, avg(sales) AS avg_sales
FROM store_days JOIN stores USING (store)
WHERE open = 1 AND store_type IS NOT NULL AND assortment IS NOT NULL GROUP BY store_type, assortment
"""

CUSTOMER_REGRESSION = """
SELECT if(promo = 1, 'Promo', 'No Promo') AS label, count(*) AS n_rows,
    if(count(DISTINCT customers) > 1, regr_slope(sales, customers), NULL) AS slope,
    if(count(DISTINCT customers) > 1, regr_intercept(sales, customers), NULL) AS intercept,
    if(count(DISTINCT customers) > 1 AND count(DISTINCT sales) > 1, corr(sales, customers), NULL) AS correlation,
    sum(sales) / nullif(sum(customers), 0) AS sales_per_customer
FROM store_days WHERE open = 1 AND promo IN (0, 1) AND sales IS NOT NULL AND customers IS NOT NULL GROUP BY promo
"""

PROMO_UPLIFT = """
SELECT store, count(*) FILTER (promo = 1) AS promo_rows, count(*) FILTER (promo = 0) AS plain_rows,
    median(sales) FILTER (promo = 1) AS promo_median, median(sales) FILTER (promo = 0) AS plain_median,
    promo_median / nullif(plain_median, 0) AS ratio
FROM store_days WHERE open = 1 AND promo IN (0, 1) AND sales IS NOT NULL GROUP BY store
"""

HOLIDAY_MEANS = """
SELECT coalesce(state_holiday, '0') AS state_holiday, school_holiday, count(*) AS n_rows,
    count(*) FILTER (open = 1) / count(*) AS open_share, avg(sales) FILTER (open = 1) AS avg_sales
FROM store_days WHERE school_holiday IN (0, 1) GROUP BY 1, 2
"""

CLOSURE_SPELLS = """
WITH dates AS (SELECT store, date, bool_or(open = 1) AS trades FROM store_days GROUP BY store, date),
spells AS (
    SELECT store, date + 1 AS first_day, lead(date) OVER (PARTITION BY store ORDER BY date) - 1 AS last_day
    FROM dates WHERE trades
)
SELECT spells.store, first_day, last_day, (last_day - first_day + 1)::INT AS n_days,
    (last_day - first_day + 1 - count(date))::INT AS n_absent
FROM spells LEFT JOIN dates ON dates.store = spells.store AND date BETWEEN first_day AND last_day
WHERE last_day - first_day + 1 >= 14 GROUP BY spells.store, first_day, last_day
"""
