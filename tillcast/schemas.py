"""Column names and types of the input tables."""

from collections.abc import Mapping

Schema = Mapping[str, str]

STORE_DAY_SCHEMA = {
    "store": "bigint",
    "day_of_week": "int",
    "date": "date",
    "sales": "bigint",
    "customers": "bigint",
    "open": "int",
    "promo": "int",
    "state_holiday": "string",
    "school_holiday": "int",
}
STORE_SCHEMA = {
    "store": "bigint",
    "store_type": "string",
    "assortment": "string",
    "competition_distance": "double",
    "competition_open_since_month": "int",
    "competition_open_since_year": "int",
    "promo2": "int",
    "promo2_since_week": "int",
    "promo2_since_year": "int",
    "promo_interval": "string",
}
RAW_FILE_SCHEMA = {"file_id": "bigint", "file_name": "string", "content": "string"}
REPORT_METADATA_SCHEMA = {"report_id": "bigint", "sent_at": "timestamp"}
DAY_REPORT_SCHEMA = {**REPORT_METADATA_SCHEMA, **STORE_DAY_SCHEMA}
PLANNED_DAY_SCHEMA = {
    "plan_id": "bigint",
    **{
        name: dtype
        for name, dtype in STORE_DAY_SCHEMA.items()
        if name not in ("sales", "customers")
    },
}
PLANNER_FORECAST_SCHEMA = {
    "store": "bigint",
    "model": "string",
    "date": "date",
    "forecast": "double",
}
FORECAST_REQUEST_SCHEMA = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    "store": "bigint",
    "model": "string",
    "horizon": "int",
}

SCHEMAS: Mapping[str, Schema] = {
    "store_days": STORE_DAY_SCHEMA,
    "stores": STORE_SCHEMA,
    "day_files": RAW_FILE_SCHEMA,
    "store_files": RAW_FILE_SCHEMA,
    "day_reports": DAY_REPORT_SCHEMA,
    "planned_days": PLANNED_DAY_SCHEMA,
    "planner_forecasts": PLANNER_FORECAST_SCHEMA,
    "forecast_requests": FORECAST_REQUEST_SCHEMA,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
