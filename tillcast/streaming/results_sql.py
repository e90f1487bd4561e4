"""DuckDB reference queries for the expected output of each streaming job after all input has been processed."""

from tillcast.plans.ingest_sql import SALES_LINES, build_features_sql
from tillcast.plans.inputs_sql import (
    DAY_COLUMNS,
    ERROR_MEASURES,
    LATEST_REPORTS_CTE,
    SALES_SERIES,
)
from tillcast.plans.planners_sql import PLANNER_FORECASTS_CTE
from tillcast.plans.series_sql import NEXT_DAY_AGGREGATES

FILE_INGEST_COUNTS = f"""
WITH {SALES_LINES}
SELECT file_id, count(line_no) FILTER (reason IS NULL) AS n_accepted, count(reason) AS n_rejected,
    coalesce(sum(sales) FILTER (reason IS NULL), 0)::BIGINT AS sales,
    min(date) FILTER (reason IS NULL) AS date_min, max(date) FILTER (reason IS NULL) AS date_max
FROM day_files LEFT JOIN sales_lines USING (file_id) GROUP BY file_id
"""

STORE_WEEKLY = """
SELECT store, date + (7 - isodow(date))::INT AS week_end, count(*) AS n_rows, count(*) FILTER (promo = 1) AS promo_rows,
    coalesce(sum(sales), 0)::BIGINT AS sales, coalesce(sum(customers), 0)::BIGINT AS customers
FROM store_days WHERE open = 1 GROUP BY 1, 2
"""

STORE_NEXT_STEP_FEATURES = f"""
WITH {SALES_SERIES} SELECT store, {NEXT_DAY_AGGREGATES} FROM series WHERE store IS NOT NULL GROUP BY store
"""

LATEST_REPORTS = (
    f"WITH {LATEST_REPORTS_CTE} SELECT {DAY_COLUMNS}, report_id FROM newest"
)

ENRICHED_REPORTS = f"""
WITH reports AS (SELECT DISTINCT report_id, {DAY_COLUMNS} FROM day_reports WHERE store IS NOT NULL AND date IS NOT NULL)
{build_features_sql("reports", "stores", fill_distance=False)}
"""

REPORTED_SCORES = f"""
WITH {LATEST_REPORTS_CTE}, {PLANNER_FORECASTS_CTE}
SELECT model, count(*) AS n_days, {ERROR_MEASURES}
FROM handed_in JOIN (SELECT store, date, sales AS actual FROM newest WHERE open = 1) USING (store, date)
WHERE forecast IS NOT NULL AND actual IS NOT NULL GROUP BY model
"""
