"""Tests for reading CSV exports. All malformed lines are synthetic."""

import csv
import datetime as dt
import io

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.awkward_chain import SALES_HEADER
from tests.support import make_df
from tillcast.sources.csv_files import (
    SALES_CSV,
    STORES_CSV,
    parse_lines,
    read_raw_files,
    read_uniform_csv,
)
from tillcast.sources.tables import read_table


def parse_csv_content(spark, content: str, layout=SALES_CSV) -> list:
    files_df = make_df(
        spark, "day_files", [{"file_id": 1, "file_name": "a.csv", "content": content}]
    )
    return parse_lines(files_df, layout).orderBy("line_no").collect()


def test_malformed_lines_get_first_matching_rejection_reason(spark):
    expected_reasons = {
        "1,2019-01-01,5": None,
        "-1,2019-01-01,-007": None,
        '"1","2019-01-01",""': None,
        "1,2019-01-01": "field_count",
        ",,x,": "field_count",
        '1,2019-01-01,"5': "field_count",
        ",2019-01-01,x": "missing_key",
        '1,"",5': "missing_key",
        "1,2019-02-29,5": "bad_value",
        "1,2019-1-1,5": "bad_value",
        "1,2019-01-01,5.0": "bad_value",
        "1,2019-01-01, 5": "bad_value",
        "1,2019-01-01,9223372036854775808": "bad_value",
        "Store,Date,Sales": "bad_value",
    }
    assert {
        row.line: row.reason
        for row in parse_csv_content(
            spark, "\n".join(["Store,Date,Sales", *expected_reasons])
        )
    } == expected_reasons


def test_columns_are_resolved_by_name_and_line_numbers_include_empty_lines(spark):
    content = '\N{BYTE ORDER MARK}"Sales",Note,Date,Store,Sales\r\n\r\n7,"a, ""b""",2019-01-02,3,8\r\n'
    (row,) = parse_csv_content(spark, content)
    assert (row.line_no, row.store, row.date, row.sales, row.customers) == (
        3,
        3,
        dt.date(2019, 1, 2),
        7,
        None,
    )


@settings(
    max_examples=5,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    derandomize=True,
)
@given(
    texts=st.lists(
        st.text(st.sampled_from('a é,"\\#\t'), max_size=6), min_size=40, max_size=60
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_writer_output_round_trips(spark, texts, quoting):
    buffer = io.StringIO()
    rows = [
        ("StoreType", "Store", "PromoInterval"),
        *((text, 1, text[::-1]) for text in texts),
    ]
    csv.writer(buffer, quoting=quoting).writerows(rows)
    parsed_rows = [
        (row.store_type, row.promo_interval, row.reason)
        for row in parse_csv_content(spark, buffer.getvalue(), STORES_CSV)
    ]
    assert parsed_rows == [(text or None, text[::-1] or None, None) for text in texts]


def test_reads_directory_of_files_with_different_headers(spark, tmp_path):
    (tmp_path / "north.csv").write_text("Store,Date\n1,2019-01-01\n")
    (tmp_path / "south.csv").write_text("Date,Store\n2019-01-02,2\n")
    rows = parse_lines(read_raw_files(spark, str(tmp_path)), SALES_CSV).collect()
    assert sorted((row.store, row.date.day) for row in rows) == [(1, 1), (2, 2)]
    assert len({row.file_id for row in rows}) == 2


def test_read_uniform_csv_fails_instead_of_dropping_malformed_records(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(
        f"{SALES_HEADER}\n1,5,2015-07-31,many,555,1,1,0,1\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_uniform_csv(spark, str(tmp_path / "sales.csv"), SALES_CSV).collect()
