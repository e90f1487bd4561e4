"""DuckDB SQL reference queries for the expected contents of the saved tables after applying the day reports."""

from tillcast.plans.ingest_sql import build_features_sql
from tillcast.plans.inputs_sql import (
    DAY_COLUMNS,
    LATEST_REPORTS_CTE,
    filled_series_ctes,
    seasonal_naive_day_sql,
    horizon_steps_sql,
)

_MERGED_CTES = f"""{LATEST_REPORTS_CTE},
merged AS (
    SELECT {DAY_COLUMNS}, NULL::BIGINT AS report_id FROM store_days ANTI JOIN newest USING (store, date)
    UNION ALL SELECT {DAY_COLUMNS}, report_id FROM newest
)"""

MERGED_HISTORY = f"WITH {_MERGED_CTES} SELECT * FROM merged"

MERGED_FEATURES = f"""WITH {_MERGED_CTES} {build_features_sql(f"(SELECT {DAY_COLUMNS} FROM merged)", "stores")}"""

REFRESHED_FORECASTS = f"""
WITH {_MERGED_CTES},
known AS (
    SELECT store AS series_id, store, date, avg(sales) AS sales
    FROM merged WHERE open = 1 AND sales IS NOT NULL GROUP BY store, date
), {filled_series_ctes()},
ahead AS (SELECT store, n, last_date, {horizon_steps_sql(28)} FROM series WHERE day_no = 1)
SELECT ahead.store, ahead.last_date + step AS date, step, sales AS forecast,
    ahead.store IN (SELECT store FROM newest) AS refreshed
FROM ahead JOIN series ON series.store = ahead.store AND day_no = {seasonal_naive_day_sql("ahead.n", "step")}
"""

MONTHLY_RECONCILIATION = f"""
WITH {_MERGED_CTES},
entries AS (
    SELECT 'before' AS kind, date, sales FROM store_days
    UNION ALL SELECT 'replaced', date, sales FROM store_days SEMI JOIN newest USING (store, date)
    UNION ALL SELECT 'reported', date, sales FROM newest
    UNION ALL SELECT 'after', date, sales FROM merged
)
SELECT date_trunc('month', date)::DATE AS month,
    count(*) FILTER (kind = 'before') AS rows_before, count(*) FILTER (kind = 'replaced') AS rows_replaced,
    count(*) FILTER (kind = 'reported') AS rows_reported, count(*) FILTER (kind = 'after') AS rows_after,
    coalesce(sum(sales) FILTER (kind = 'before'), 0)::BIGINT AS sales_before,
    coalesce(sum(sales) FILTER (kind = 'after'), 0)::BIGINT AS sales_after
FROM entries GROUP BY ALL
"""
