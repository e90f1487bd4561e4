"""Parse CSV exports from stores and districts into typed rows.

Exports vary in column order, quoting and line endings, and may contain malformed lines. Spark's CSV reader applies one
column order to all files and does not expose line numbers, so exports are loaded as ``(file_id, file_name, content)``
rows and parsed with column expressions. Use :func:`read_uniform_csv` for large exports that share the same header.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    when,
    xxhash64,
)

from tillcast.operators.sizing import repartition_if_small
from tillcast.schemas import STORE_SCHEMA, STORE_DAY_SCHEMA, Schema, to_ddl

LINE_LOCATION_SCHEMA = {"file_id": "bigint", "line_no": "int"}
REJECTED_LINE_SCHEMA = {**LINE_LOCATION_SCHEMA, "reason": "string", "line": "string"}

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Matches one field and its trailing comma. Group 2 is the field without its enclosing quotes. Matching stops at an
# unclosed quote, so a line truncated inside a quoted field yields too few fields.
FIELD_PATTERN = r'\G("?+)((?<=")[^"]*+(?:""[^"]*+)*+|[^,]*+)\1,'
# Valid format for each data type. Casts alone would also accept "1.5", " 7" and "2019-2".
TYPE_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


@dataclass(frozen=True)
class CsvLayout:
    """Layout of a CSV export: its schema, column-to-header mapping and required key columns."""

    schema: Schema
    headers: Mapping[str, str]
    keys: tuple[str, ...]


# Layouts of the sales and store exports.
SALES_CSV = CsvLayout(
    STORE_DAY_SCHEMA,
    headers={
        "store": "Store",
        "day_of_week": "DayOfWeek",
        "date": "Date",
        "sales": "Sales",
        "customers": "Customers",
        "open": "Open",
        "promo": "Promo",
        "state_holiday": "StateHoliday",
        "school_holiday": "SchoolHoliday",
    },
    keys=("store", "date"),
)
STORES_CSV = CsvLayout(
    STORE_SCHEMA,
    headers={
        "store": "Store",
        "store_type": "StoreType",
        "assortment": "Assortment",
        "competition_distance": "CompetitionDistance",
        "competition_open_since_month": "CompetitionOpenSinceMonth",
        "competition_open_since_year": "CompetitionOpenSinceYear",
        "promo2": "Promo2",
        "promo2_since_week": "Promo2SinceWeek",
        "promo2_since_year": "Promo2SinceYear",
        "promo_interval": "PromoInterval",
    },
    keys=("store",),
)


def parse_lines(files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each non-empty data line into typed columns and a rejection ``reason``, which is null for valid lines.

    The reason is the first failed check: ``field_count`` (differs from the header), ``missing_key`` or ``bad_value``.
    """
    lines = repartition_if_small(
        _explode_data_lines(files, layout), files, "file_id", "line_no"
    )
    raw = lines.withColumn("fields", _fields(col("line"))).select(
        *LINE_LOCATION_SCHEMA,
        "line",
        (size("fields") == col("width")).alias("fits_header"),
        *(
            nullif(get("fields", col(f"{name}_at")), lit("")).alias(f"{name}_text")
            for name in layout.schema
        ),
    )
    typed = raw.withColumns(
        {
            name: _cast_field(col(f"{name}_text"), dtype)
            for name, dtype in layout.schema.items()
        }
    )
    missing_key = reduce(or_, (isnull(f"{name}_text") for name in layout.keys))
    cast_failed = reduce(
        or_, (isnotnull(f"{name}_text") & isnull(name) for name in layout.schema)
    )
    reason = (
        when(~col("fits_header"), "field_count")
        .when(missing_key, "missing_key")
        .when(cast_failed, "bad_value")
    )
    # The explode blocks predicate pushdown, which would otherwise re-split each line for every column.
    return typed.select(
        *LINE_LOCATION_SCHEMA,
        *layout.schema,
        "line",
        explode(array(reason)).alias("reason"),
    )


def get_accepted_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines from :func:`parse_lines` as typed rows."""
    return lines.filter(isnull("reason")).drop("line", "reason")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines from :func:`parse_lines` with their location, rejection reason and raw text."""
    return lines.filter(isnotnull("reason")).select(*REJECTED_LINE_SCHEMA)


def read_raw_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of CSV exports as input for :func:`parse_lines`. ``file_id`` is a hash of the file path."""
    return spark.read.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("content"),
    )


def read_uniform_csv(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read CSV files of any size in parallel. They must share the same header, and a malformed line fails the job."""
    dialect = {"header": True, "escape": '"'}
    header_to_column = {header: name for name, header in layout.headers.items()}
    headers = spark.read.options(**dialect).csv(path).columns
    file_schema = {
        f"`{header}`": layout.schema.get(header_to_column.get(header), "string")
        for header in headers
    }
    df = (
        spark.read.schema(to_ddl(file_schema))
        .options(**dialect, enforceSchema=False, mode="FAILFAST")
        .csv(path)
    )
    return df.select(
        *(
            (
                col(header)
                if header in headers
                else lit(None).cast(layout.schema[name])
            ).alias(name)
            for name, header in layout.headers.items()
        )
    )


def _explode_data_lines(files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Explode files into one row per data line, with the header's field count (``width``) and column positions."""
    first_line = regexp_replace(
        substring_index("content", "\n", 1), rf"\A{BYTE_ORDER_MARK}|\r\z", ""
    )
    indexed_files = files.withColumn("header", _fields(first_line)).select(
        "file_id",
        "content",
        size("header").alias("width"),
        *(
            (array_position("header", header) - 1).alias(f"{name}_at")
            for name, header in layout.headers.items()
        ),
    )
    lines = indexed_files.select(
        "*", posexplode(split("content", r"\r?\n")).alias("position", "line")
    )
    data_lines = lines.filter((col("position") > 0) & (col("line") != ""))
    return data_lines.withColumn("line_no", col("position") + 1).drop(
        "content", "position"
    )


def _fields(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(FIELD_PATTERN), 2)


def _cast_field(text: Column, dtype: str) -> Column:
    if dtype == "string":
        return replace(text, lit('""'), lit('"'))
    return when(text.rlike(rf"\A{TYPE_PATTERNS[dtype]}\z"), text.try_cast(dtype))
