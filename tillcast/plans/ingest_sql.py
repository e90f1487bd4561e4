"""DuckDB SQL reference implementations of the ingest jobs."""

from tillcast.plans.inputs_sql import PROMO2_ACTIVE, STATE_HOLIDAY_FLAG
from tillcast.sources.csv_files import SALES_CSV, STORES_CSV, CsvLayout

_TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": "-?[0-9]+([.][0-9]+)?",
    "date": r"\d{4}-\d\d-\d\d",
}


def _fields(line: str) -> str:
    return f"""[
        nullif(if(regexp_full_match(field, '(?s)".*"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""


def _cast_field_sql(column: str, data_type: str) -> str:
    if data_type == "string":
        return f"{column}_text"
    year_check = f" AND {column}_text NOT LIKE '0000%'" if data_type == "date" else ""
    return f"if(regexp_full_match({column}_text, '{_TYPE_PATTERNS[data_type]}'){year_check}, try_cast({column}_text AS {data_type}), NULL)"


def _parsed_lines_ctes(cte_name: str, table: str, layout: CsvLayout) -> str:
    text_columns = (
        f"fields[list_position(header, '{header}')] AS {column}_text"
        for column, header in layout.headers.items()
    )
    return rf"""
{cte_name}_raw AS (
    SELECT file_id, {_fields("lines[1]")} AS header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT file_id, regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS lines FROM {table}
    )
),
{cte_name} AS (
    SELECT file_id, line_no::INT AS line_no,
        {", ".join(f"{_cast_field_sql(column, data_type)} AS {column}" for column, data_type in layout.schema.items())}, line,
        CASE WHEN len(fields) <> len(header) THEN 'field_count'
            WHEN {" OR ".join(f"{key}_text IS NULL" for key in layout.keys)} THEN 'missing_key'
            WHEN {" OR ".join(f"{column}_text IS NOT NULL AND {column} IS NULL" for column in layout.schema)}
            THEN 'bad_value'
        END AS reason
    FROM (SELECT *, {", ".join(text_columns)} FROM (SELECT *, {_fields("line")} AS fields FROM {cte_name}_raw))
    WHERE line_no > 1 AND line <> ''
)"""


def build_features_sql(
    days_table: str, stores_table: str, fill_distance: bool = True
) -> str:
    """Return a query that joins store days to store attributes and derives the feature columns."""
    valid_distance = "if(isnan(competition_distance), NULL, competition_distance)"
    distance = (
        f"coalesce({valid_distance}, median({valid_distance}) OVER ())"
        if fill_distance
        else "competition_distance"
    )
    return f"""
SELECT d.* REPLACE (coalesce(state_holiday, '0') AS state_holiday),
    s.* EXCLUDE (store) REPLACE ({distance} AS competition_distance),
    year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day, week(date)::INT AS week_of_year,
    quarter(date)::INT AS quarter, coalesce(day_of_week >= 6, false)::INT AS is_weekend,
    (day(date) = 1)::INT AS is_month_start, (day(date + 1) = 1)::INT AS is_month_end,
    {STATE_HOLIDAY_FLAG} AS state_holiday_flag,
    greatest(0, 12 * (year(date) - coalesce(competition_open_since_year, year(date)))
        + month(date) - coalesce(competition_open_since_month, month(date)))::INT AS competition_open_months,
    {PROMO2_ACTIVE} AS promo2_active
FROM {days_table} AS d LEFT JOIN {stores_table} AS s ON d.store = s.store"""


SALES_LINES = _parsed_lines_ctes("sales_lines", "day_files", SALES_CSV)
STORE_LINES = _parsed_lines_ctes("store_lines", "store_files", STORES_CSV)

ACCEPTED_SALES_LINES = f"WITH {SALES_LINES} SELECT * EXCLUDE (line, reason) FROM sales_lines WHERE reason IS NULL"

ACCEPTED_STORE_LINES = f"WITH {STORE_LINES} SELECT * EXCLUDE (line, reason) FROM store_lines WHERE reason IS NULL"

REJECTED_LINES = f"""
WITH {SALES_LINES}, {STORE_LINES}
SELECT 'day_files' AS source, file_id, line_no, reason, line FROM sales_lines WHERE reason IS NOT NULL
UNION ALL
SELECT 'store_files', file_id, line_no, reason, line FROM store_lines WHERE reason IS NOT NULL
"""

FEATURES_FROM_CSV = f"""
WITH {SALES_LINES}, {STORE_LINES},
accepted AS (SELECT * EXCLUDE (line, reason) FROM sales_lines WHERE reason IS NULL),
described AS (
    SELECT * EXCLUDE (file_id, line_no, line, reason) FROM store_lines WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY store ORDER BY file_id DESC, line_no DESC) = 1
) {build_features_sql("accepted", "described")}
"""

FEATURE_TABLE = build_features_sql("store_days", "stores")

RULE_VIOLATIONS = """
WITH rules (rule) AS (
    VALUES ('repeated_key'), ('unlisted_store'), ('wrong_weekday'), ('bad_flag'), ('bad_holiday_code'),
        ('missing_sales'), ('negative_amount'), ('sales_while_closed')
),
breaches (rule, store) AS (
    SELECT 'repeated_key', store FROM store_days QUALIFY count(*) OVER (PARTITION BY store, date) > 1
    UNION ALL SELECT 'unlisted_store', store FROM store_days ANTI JOIN stores USING (store)
    UNION ALL SELECT 'wrong_weekday', store FROM store_days WHERE day_of_week IS DISTINCT FROM isodow(date)
    UNION ALL SELECT 'bad_flag', store FROM store_days
        WHERE (open IN (0, 1) AND promo IN (0, 1) AND school_holiday IN (0, 1)) IS NOT TRUE
    UNION ALL SELECT 'bad_holiday_code', store FROM store_days WHERE state_holiday NOT IN ('0', 'a', 'b', 'c')
    UNION ALL SELECT 'missing_sales', store FROM store_days WHERE open = 1 AND sales IS NULL
    UNION ALL SELECT 'negative_amount', store FROM store_days WHERE sales < 0 OR customers < 0
    UNION ALL SELECT 'sales_while_closed', store FROM store_days WHERE open = 0 AND sales <> 0
)
SELECT rule, count(store) AS n_rows, count(DISTINCT store) AS n_stores
FROM rules LEFT JOIN breaches USING (rule) GROUP BY rule
"""

MISSPELLED_PROMO_MONTHS = f"""
WITH months AS (SELECT m::INT AS month, strftime(make_date(2000, m, 1), '%b') AS name FROM range(1, 13) AS numbers (m)),
entries AS (SELECT DISTINCT *, unnest(split(promo_interval, ',')) AS spelling FROM stores WHERE promo2 = 1)
SELECT spelling, months.month, count(DISTINCT entries.store) AS n_stores,
    count(date) FILTER ({PROMO2_ACTIVE} = 0) AS n_rows
FROM entries LEFT JOIN months ON lower(name) = lower(trim(spelling)[1:3])
LEFT JOIN store_days ON store_days.store = entries.store AND month(date) = months.month AND open = 1
WHERE spelling <> '' AND spelling IS DISTINCT FROM name GROUP BY spelling, months.month
"""
